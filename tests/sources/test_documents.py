import json

from tests.support import assert_rows, get_physical_plan
from tractwise.sources.documents import (
    parse_datastore_fetches,
    invalid_fetches,
    scan_datastore,
    scan_json_records,
)
from tractwise.sources.tables import read_table

VALID_JSON = '{"x": {"y": [1, "]}"]}, "result": {"records": [{"a": 7}, {"a": "\\u00f1", "b": null}], "limit": 2}}'


def test_reads_values_as_strings(table):
    docs_df = table("id int, body string", [(1, VALID_JSON), (2, f" \n{VALID_JSON}\n")])
    expected = [
        (doc_id, position, text, None)
        for doc_id in (1, 2)
        for position, text in enumerate(["7", "ñ"])
    ]
    assert_rows(scan_datastore(docs_df, "body", ["a", "b"]), expected)


def test_body_validation_matches_python_json_parser(table):
    # Corrupt the response at every offset by truncating it, deleting a character or inserting one.
    offsets = range(len(VALID_JSON) + 1)
    bodies = {VALID_JSON[:i] for i in offsets} | {
        VALID_JSON[:i] + VALID_JSON[i + 1 :] for i in offsets
    }
    bodies |= {
        VALID_JSON[:i] + char + VALID_JSON[i:]
        for i in offsets
        for char in '{}[],:"x0\n'
    }
    bodies |= {
        VALID_JSON + VALID_JSON,
        f"{VALID_JSON},{VALID_JSON}",
        VALID_JSON.replace('"', "'"),
        "<html>",
        "null",
        '{"result": {"records": {}}}',
    }

    def is_valid(body: str) -> bool:
        try:
            return isinstance(json.loads(body)["result"]["records"], list)
        except (ValueError, KeyError, TypeError):
            return False

    fetches_df = parse_datastore_fetches(
        table("text string, body string", [(body, body) for body in bodies]), ["a"]
    )
    assert_rows(
        fetches_df.selectExpr("text", "records IS NOT NULL"),
        [(body, is_valid(body)) for body in bodies],
    )


def test_skipping_non_object_elements_preserves_record_positions(table):
    docs_df = table(
        "body string", [['[1, {"n": 2}, null, "x", [], {"n": "junk"}]'], ['{"n": 3}']]
    )
    assert_rows(scan_json_records(docs_df, "body", "n int"), [(1, 2), (5, None)])


def test_invalid_fetches_keep_their_body(table):
    reasons = {
        None: "no_body",
        VALID_JSON[:-1]: "malformed_json",
        '{"success": false}': "no_record_array",
    }
    docs_df = table("body string", [[body] for body in (*reasons, VALID_JSON, "[]")])
    assert_rows(
        invalid_fetches(parse_datastore_fetches(docs_df, ["a"])), reasons.items()
    )


def test_filter_does_not_reparse_json(spark, awkward_dir):
    records_df = scan_datastore(
        read_table(spark, awkward_dir, "resource_docs"), "body", ["Valor"]
    )
    plan = get_physical_plan(records_df.filter("Valor > '1'"))
    assert (
        sum(
            "from_json" in line or "JsonToStructs" in line for line in plan.splitlines()
        )
        == 1
    )
