import pytest

from ranklex.llm.main_text import MainTextModel, extract_main_text, marked
from ranklex.llm.page_examples import PageMaker
from ranklex.llm.page_tree import PageTree


@pytest.fixture(scope="module")
def model():
    return MainTextModel()


def test_most_unseen_layouts_are_read_exactly(model):
    maker = PageMaker(99)
    pages = [maker.page() for _ in range(200)]
    trees = [PageTree(page) for page in pages]
    right = sum(got == tree.text_of(marked(tree)) for got, tree in zip(model.extract(pages), trees))
    assert right >= 170


def test_one_page_by_hand(spark, model):
    # An invented page with an unclosed tag, character references and markup in a script.
    page = """<html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
      <article><h1>Tea &amp; toast</h1><p>First <b>bold</b>
      line.<p>Second&nbsp;line, which is somewhat longer than the first.</article><footer>Copyright</footer></body></html>"""
    rows = [(1, page), (2, None), (3, ""), (4, "only words")]
    got = {r.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string"), model=model).collect()}
    assert got[1].replace("\xa0", " ") == "Tea & toast\n\nFirst bold line.\n\nSecond line, which is somewhat longer than the first."
    assert (got[2], got[3], got[4]) == ("", "", "only words")


def test_short_articles_are_not_lost(model):
    # Invented pages whose article is much shorter than what stands around it.
    around = "".join(f'<li><a href="/{i}">Section {i} of the site</a></li>' for i in range(12))
    page = '<html><body><nav><ul>{0}</ul></nav><div class="wrap"><article><h1>{1}</h1><p>{1} again.</p></article></div><footer><p>All rights reserved by the makers of this site.</p></footer></body></html>'
    titles = [f"Note {i}" for i in range(20)]
    assert model.extract([page.format(around, t) for t in titles]) == [f"{t}\n\n{t} again." for t in titles]
