"""Merkle tree fingerprints of documents, built with native Spark functions.

Each leaf is a paragraph, defined as one line of text. Section boundaries are content-defined: a section ends after an
empty paragraph or one whose hash is below a threshold, so an edit only affects its own boundary. Equal roots imply equal
texts. When roots differ, only sections with new hashes must be expanded to find the changed paragraphs. Each section
also stores short clause hashes, which measure how much of an edited paragraph is unchanged, even in a single-line text.
Clauses are further chunked after each word whose hash is a local minimum, so this also works without punctuation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.columns import bind, column, evaluate_once
from tractwise.llm.documents import stored, text_or_empty
from tractwise.llm.ring import RING_COLUMNS, lead_in_ring, drop_ring_padding

_LEAF_DIGITS = 32
# A leaf that sorts before this value ends its section (one in eight on average).
_SECTION_BOUNDARY = "2"
# A space that follows a punctuation mark.
_CLAUSE_SEPARATOR = r" (?<=\p{Punct} )"
# Thai, Chinese and Japanese, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0E7F\u2E80-\u9FFF\uFF00-\uFFEF"
# A word ends after whitespace or after any character of an unspaced script. An empty clause yields one empty word. The
# first alternative is only a fast path for the common case.
_WORD_PATTERN = (
    rf"\p{{Graph}}++ (?!\s)|(?!\z)[^\s{_UNSPACED_SCRIPT_RANGES}]*+\S?+\s*+|\A\z"
)
# Mean chunk length in words. Clauses with fewer words are not split.
_CHUNK_WORDS = 3
_LENGTH_BITS = 24
_MAX_CLAUSE_LENGTH = (1 << _LENGTH_BITS) - 1


def _hash_node(node_type: str, content: Column) -> Column:
    """Return the hex SHA-256 of a node. The node type is hashed too, so a paragraph cannot collide with a section."""
    return F.sha2(F.concat(F.lit(f"{node_type}:"), content), 256)


def _build_leaf(paragraph: Column) -> Column:
    """Concatenate the paragraph's hash and its length in code points."""
    return F.concat(
        F.substring(_hash_node("paragraph", paragraph), 1, _LEAF_DIGITS),
        F.length(paragraph).cast("string"),
    )


def _leaf_length(leaf: Column) -> Column:
    return F.substring(leaf, _LEAF_DIGITS + 1, 10).cast("bigint")


def _encode_clause(clause: Column) -> Column:
    """Pack a clause into one integer, with its hash in the high bits and its length in the low bits."""
    return F.shiftleft(F.xxhash64(clause), _LENGTH_BITS) + F.least(
        F.length(clause), F.lit(_MAX_CLAUSE_LENGTH)
    )


def _mark_chunk_boundaries(clause: Column) -> Column:
    """Insert a newline after each word, except the last, whose hash is no greater than those of its neighbours."""

    def insert_breaks(words: Column, hashes: Column) -> Column:
        def mark_word(word_hash: Column, index: Column) -> Column:
            is_local_min = (word_hash <= F.get(hashes, index + 1)) & (
                (index == 0) | (word_hash <= F.get(hashes, index - 1))
            )
            return F.when(
                is_local_min, F.concat(F.get(words, index), F.lit("\n"))
            ).otherwise(F.get(words, index))

        return F.when(F.size(words) < _CHUNK_WORDS, clause).otherwise(
            F.array_join(F.transform(hashes, mark_word), "")
        )

    # regexp_extract_all compiles the pattern once, whereas split would recompile it for every clause.
    tokens = F.regexp_extract_all(clause, F.lit(_WORD_PATTERN), 0)
    return bind(
        tokens,
        lambda words: bind(
            F.transform(words, lambda word: F.xxhash64(word)),
            partial(insert_breaks, words),
        ),
    )


def _fingerprint_paragraph(text: Column) -> Column:
    chunks = F.split(
        F.array_join(
            F.transform(F.split(text, _CLAUSE_SEPARATOR), _mark_chunk_boundaries), "\n"
        ),
        "\n",
    )
    clauses = F.transform(chunks, lambda chunk: _encode_clause(F.rtrim(chunk)))
    return F.struct(_build_leaf(text).alias("leaf"), clauses.alias("clauses"))


def _build_sections(paragraphs: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        leaf = F.element_at(paragraphs, position)["leaf"]
        return (
            (leaf < _SECTION_BOUNDARY)
            | (_leaf_length(leaf) == 0)
            | (position == F.size(paragraphs))
        )

    def build_node(start: Column, section_paragraphs: Column) -> Column:
        return F.struct(
            _hash_node("section", F.array_join(section_paragraphs["leaf"], ",")).alias(
                "hash"
            ),
            start.alias("first"),
            section_paragraphs["leaf"].alias("leaves"),
            F.flatten(section_paragraphs["clauses"]).alias("clauses"),
        )

    def build_section(start: Column, stop: Column) -> Column:
        # Avoid slice, which would copy all paragraphs for every section.
        return bind(
            F.transform(
                F.sequence(start, stop - 1), lambda index: F.get(paragraphs, index)
            ),
            partial(build_node, start),
        )

    return bind(
        F.filter(F.sequence(F.lit(1), F.size(paragraphs)), is_section_end),
        lambda stops: F.transform(
            stops,
            lambda stop, index: build_section(
                F.zeroifnull(F.get(stops, index - 1)), stop
            ),
        ),
    )


def _build_tree(paragraphs: Column) -> Column:
    def add_root(sections: Column) -> Column:
        return F.struct(
            _hash_node("root", F.array_join(sections["hash"], ",")).alias("root"),
            sections.alias("sections"),
        )

    return bind(_build_sections(paragraphs), add_root)


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text as a struct of ``root`` and ``sections``.

    Each section has a ``hash``, the index of its ``first`` paragraph, ``leaves`` and ``clauses``. Null is treated as
    the empty text, which is one empty paragraph. The cost is linear in the text's length.
    """
    return bind(
        F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), _fingerprint_paragraph),
        _build_tree,
    )


def _total_clause_length(clauses: Column) -> Column:
    """Sum the clause lengths in characters, counting one separator per clause."""
    num_separators = F.size(clauses).cast("bigint")
    return F.aggregate(
        clauses,
        num_separators,
        lambda acc, clause: acc + clause.bitwiseAND(_MAX_CLAUSE_LENGTH),
    )


def sketch(tree: Column) -> Column:
    """Reduce a tree to the fields used for comparison: its ``root``, ``sections`` hashes and distinct ``clauses``."""
    clauses = F.array_distinct(F.flatten(tree["sections"]["clauses"]))
    return F.struct(
        tree["root"].alias("root"),
        tree["sections"]["hash"].alias("sections"),
        clauses.alias("clauses"),
    )


def sketch_similarity(left: Column, right: Column) -> Column:
    """Return 1 if the roots of two sketches match, otherwise the length-weighted Dice coefficient of their clauses.

    A root mismatch counts as one unshared character, so texts with reordered paragraphs score just below 1.
    """
    shared_length = _total_clause_length(
        F.array_intersect(left["clauses"], right["clauses"])
    )
    total_length = _total_clause_length(left["clauses"]) + _total_clause_length(
        right["clauses"]
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(
        2 * shared_length / (total_length + 1)
    )


def count_changed_sections(before: Column, after: Column) -> Column:
    """Count the distinct sections that are in the ``after`` sketch but not in the ``before`` sketch."""
    return F.size(F.array_except(after["sections"], before["sections"]))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the root hash) and ``tree`` for every row, regardless of id, without a shuffle."""
    trees = docs.select(
        "doc_id", evaluate_once(merkle_tree(F.col("text"))).alias("tree")
    )
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def _build_sketches(versions: Mapping[str, str]) -> Column:
    """Build sketches of ``text`` and each version. A paragraph that is unchanged at the same index is hashed only once."""

    def fingerprint_all_versions(base_lines: Column) -> Column:
        def fingerprint_version(base_fingerprints: Column, column_name: str) -> Column:
            def reuse_or_compute(line: Column, index: Column) -> Column:
                return F.when(
                    line == F.get(base_lines, index), F.get(base_fingerprints, index)
                ).otherwise(_fingerprint_paragraph(line))

            return F.transform(
                F.split(text_or_empty(column_name), "\n"), reuse_or_compute
            )

        fingerprints = F.transform(base_lines, _fingerprint_paragraph)
        return bind(
            fingerprints,
            lambda base: F.array(
                base, *(fingerprint_version(base, name) for name in versions.values())
            ),
        )

    return F.transform(
        F.transform(
            bind(F.split(text_or_empty(), "\n"), fingerprint_all_versions), _build_tree
        ),
        sketch,
    )


def _compare_sketches(
    sketched: DataFrame,
    version_sketches: Mapping[str, Column],
    keep_columns: Sequence[str],
) -> DataFrame:
    base_sketch = F.col("sketches")[0]
    result_columns = {"fingerprint": base_sketch["root"]}
    for name, version_sketch in version_sketches.items():
        result_columns[f"{name}_fingerprint"] = version_sketch["root"]
        result_columns[f"near_{name}"] = sketch_similarity(base_sketch, version_sketch)
        result_columns[f"{name}_changed_sections"] = count_changed_sections(
            base_sketch, version_sketch
        )
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in keep_columns
        if name.lower() not in result_columns
    ]
    return sketched.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in result_columns.items()),
    )


def _sketches_by_version(versions: Mapping[str, str]) -> dict[str, Column]:
    return {
        name: F.col("sketches")[position]
        for position, name in enumerate(versions, start=1)
    }


def compare_versions(
    docs: DataFrame,
    versions: Mapping[str, str],
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compare each row's ``text`` with other text columns of that row. ``versions`` maps version names to columns.

    Returns:
        The ``keep_columns`` and ``fingerprint``, then for each version ``<name>_fingerprint``, ``near_<name>`` (see
        :func:`sketch_similarity`) and ``<name>_changed_sections``. Null texts are treated as empty, and each row is
        processed independently.
    """
    sketched = docs.select(
        F.struct(*map(column, keep_columns)).alias("row"),
        evaluate_once(_build_sketches(versions)).alias("sketches"),
    )
    return _compare_sketches(sketched, _sketches_by_version(versions), keep_columns)


def compare_neighbours(
    ring: DataFrame,
    versions: Mapping[str, str],
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Like :func:`compare_versions` for the output of :func:`ring.build_ring`, adding the next document as version ``next``.

    Each document's tree is built once and its sketch is reused by its neighbour. No additional shuffle is needed.
    """
    sketched = ring.select(
        *RING_COLUMNS,
        F.struct(*map(column, keep_columns)).alias("row"),
        _build_sketches(versions).alias("sketches"),
    )
    paired = drop_ring_padding(
        sketched.withColumn("next", lead_in_ring(F.col("sketches")[0]))
    )
    return _compare_sketches(
        paired, {**_sketches_by_version(versions), "next": F.col("next")}, keep_columns
    )


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes whose ``hash`` has no match on the opposite side (before or after) of the same document."""
    nodes = stored(nodes)
    opposite_keys = nodes.select(
        "doc_id", "hash", (~F.col("added")).alias("added")
    ).distinct()
    return nodes.join(opposite_keys, ["doc_id", "hash", "added"], "left_anti")


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two outputs of :func:`fingerprint_documents` by traversing only the branches that differ. No text is needed.

    Returns:
        One row per paragraph that is on one side but missing from the other side's changed sections: ``doc_id``,
        ``added`` (false if removed), ``section`` and ``paragraph`` (zero-based indices on its own side) and ``n_chars``.
        Paragraphs that only moved are not edits. A document that is missing from one side or has a null id is reported
        in full. Duplicate rows are reported once, and empty inputs produce no edits.
    """
    sides = [
        side.select(
            "doc_id",
            F.lit(added).alias("added"),
            F.col("tree.root").alias("hash"),
            "tree.sections",
        )
        for side, added in ((before, False), (after, True))
    ]
    changed_roots = _find_unmatched_nodes(sides[0].union(sides[1]))
    exploded_sections = changed_roots.select(
        "doc_id", "added", F.posexplode("sections").alias("section", "node")
    )
    changed_sections = _find_unmatched_nodes(
        exploded_sections.select("doc_id", "added", "section", "node.*")
    )
    leaves = changed_sections.select(
        "doc_id",
        "added",
        "section",
        "first",
        F.posexplode("leaves").alias("place", "hash"),
    )
    paragraph_index = F.col("first") + F.col("place")
    n_chars = _leaf_length(F.col("hash"))
    edits = _find_unmatched_nodes(leaves).withColumns(
        {"paragraph": paragraph_index, "n_chars": n_chars}
    )
    return edits.select("doc_id", "added", "section", "paragraph", "n_chars").distinct()
