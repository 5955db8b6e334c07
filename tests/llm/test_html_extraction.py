"""The block labeller on pages that the test builds."""

import pytest

from cantus.llm import html_extraction

#: Made up for the test: one page in the usual elements, one in named containers.
PAGES = [
    "<nav><ul><li><a href='/a'>Home</a></li></ul></nav><article><h1>A day</h1><p>It   rained &amp; poured all day.<p>Then it stopped.</article>"
    "<footer>&copy; nobody</footer>",
    "<div class='menu'><a href='/a'>Home</a></div><div class='content'><p>The first long paragraph of the story.</p><script>var a='</p>';</script>"
    "<p>The second one ends it.</p></div><div class='comments'><p>I liked this story a lot.</p></div>",
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([*enumerate(PAGES), (2, None), (3, "")], "page_id long, html string")


def test_articles_without_what_surrounds_them(pages):
    model = html_extraction.fit_labeller(pages)
    found = {r.page_id: r.text for r in html_extraction.extract_articles(pages, model).collect()}
    assert found == {
        0: "A day\nIt rained & poured all day.\nThen it stopped.",
        1: "The first long paragraph of the story.\nThe second one ends it.",
        2: "",
        3: "",
    }


def test_quoted_signs_and_containers_far_out():
    deep = "<div>" * 90 + "<p title=\"a > b\" id='c>d' lang=en>It rained.</p>" + "</div>" * 90
    blocks = html_extraction.read_blocks(f"<section class='comments'>{deep}</section><p class=\"open>After it.")
    assert [b[0] for b in blocks] == ["It rained.", "After it."]
    assert blocks[0][1].startswith("section comments div")
    assert blocks[1][1].startswith("p")
