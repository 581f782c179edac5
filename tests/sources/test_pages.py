from html.parser import HTMLParser

from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_rows, data_dir
from tractwise.sources.pages import build_export_manifest, extract_links
from tractwise.sources.tables import read_table

FRAGMENTS = [
    '<a href="double?a=1&amp;L=2">',
    "<A HREF='single \"quoted\"'>",
    "<a class=x href=bare?t=1>",
    '<a\n data-href="no" href = "spaced" title="a>b">',
    "<a title=\" href='no' \" href=after>",
    '<a download href="flag"/>',
    '<a href="">',
    '<a name="anchor">',
    '<abbr href="no">',
    "<img alt=\"<a href='no'>\">",
    '<!-- <a href="no"> -->',
    "<script>'<!--<a href=\"no\">'</script>",
    '<STYLE media=x>/* <a href="no"> */</STYLE >',
    '<a href="a<!--b-->c">',
    "it's 1 < 2 ",
    "<li>",
    "</a>",
]


class AnchorParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.links = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.links += [value for name, value in attrs if (tag, name) == ("a", "href")]


def assert_links_match_html_parser(pages_df):
    expected = [
        (page_id, *link)
        for page_id, html in pages_df.collect()
        for link in enumerate(AnchorParser(html or "").links)
    ]
    assert_rows(extract_links(pages_df, "html", ""), expected)


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=30,
        max_size=40,
    )
)
def test_extracts_links_from_random_pages(table, pages):
    assert_links_match_html_parser(
        table("page_id int, html string", enumerate([*pages, "".join(FRAGMENTS)]))
    )


def test_extracts_links_from_generated_index_pages(spark):
    pages_df = read_table(spark, data_dir("sf0.1"), "index_pages")
    assert_links_match_html_parser(pages_df.select("page_id", "html"))


def test_extracts_links_from_long_and_truncated_markup(table):
    pages = [
        "<a " + 'x="y" ' * 100_000 + "href=last>",
        "<a href=first><!--" + "<a href=no>" * 100_000,
        "<a href=first>" + "<a href=no " * 100_000,
    ]
    links_df = extract_links(
        table("html string", [[html] for html in pages]), "html", ""
    )
    assert_rows(links_df, [(0, "last"), (0, "first"), (0, "first")])


def test_link_without_id_has_null_url(table):
    links_df = table(
        "href string",
        [["Export?t=a_1&L=1&t=2&L"], ["Export?t=&L=1"], ["Export?tpx=3&L=1"]],
    )
    manifest_df = build_export_manifest(
        links_df, "t", "https://stats.example/%20/{}.csv"
    ).drop("href")
    assert_rows(
        manifest_df,
        [("a_1", "https://stats.example/%20/a_1.csv"), (None, None), (None, None)],
    )
