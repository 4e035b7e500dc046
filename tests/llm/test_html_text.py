import html
import re

import pytest

from carestage.llm.html_text import extract_text, learn_wrapper, main_part, page_texts

PAGES = "page_id long, url string, html string"


def page(title, paragraphs, links=3, extra=""):
    menu = "".join(f"<li><a href='/{i}'>Item {i}</a>" for i in range(links))
    text = "".join(f"<p>{p}" for p in paragraphs)
    return f"""<!DOCTYPE html><html><head><title>{title}</title><style>p {{}}</style><script>if (a < b) "</p>";</script></head>
<body><div class="site-header">Site name</div><ul class="menu">{menu}</ul>{extra}<div id="c1"><h1>{title}</h1>{text}
<form><input name=q>Find</form></div><div class="comments"><p>First!</div><footer>&copy; 2020</footer></body></html>"""


def test_wrapper_of_aligned_pages():
    wrapper = learn_wrapper([page("One", ["a", "b"]), page("Two", ["c"], 5), page("Three", ["d", "e", "f"], 1, "<div class=notice>Old browser</div>")])
    text = wrapper.expression()
    assert "(<li><a>#</a></li>)+".replace("</a>", "</>").replace("</li>", "</>") in text
    assert "(<div.notice>Old browser</>)?" in text and "<h1>#</>(<p>#</>)+" in text and "Site name" in text
    assert main_part(wrapper)[-1] == "div.c1"


@pytest.mark.parametrize("copies", [1, 40])
def test_main_text(spark, copies):
    rows, want = [], {}
    for i in range(copies):
        rows.append((i, f"http://u@Host.example:80/{i}", page(f"Title {i}", ["Fish &amp; chips&#33;", "a <b>b</b>c\n\t d", "&lt;p&gt;"] + ["more"] * (i % 3), i % 4)))
        want[i] = f"Title {i} Fish & chips! a bc d <p>" + " more" * (i % 3)
    rows += [(100, None, None), (101, "", ""), (102, "x", "just text"), (103, "http://h.example", "<p>" * 3000 + "deep"), (104, "http://h2.example", "<nav>menu</nav>"), (105, "http://h3.example", "a<" + "b " * 50_000), (105, "http://h3.example", "a<" + "b " * 50_000)]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert {i: got[i].text for i in want} == want
    assert [got[i].text for i in (100, 101, 102, 103, 104)] == ["", "", "just text", "deep", ""] and len(got) == copies + 6
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_heading_beside_a_long_text(spark):
    rows = [(i, f"http://host.example/{i}", f"<body><div class=top>Site name</div><article><h1>Title {i}</h1><div class=content><p>{f'word{i} ' * 2000}</div></article>") for i in range(5)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Title {i} " + " ".join([f"word{i}"] * 2000) for i in range(5)}


def test_rare_layout_of_a_host(spark):
    """A few pages have a second section beside the article."""
    rows, want = [], {}
    for i in range(200):
        more = f"<section><p>More {i}</section>" if i % 20 == 0 else ""
        rows.append((i, f"http://host.example/{i}", f"<body><div class=top>Site name</div><main><article><p>Text {i}</article>{more}</main>"))
        want[i] = f"Text {i}" + (f" More {i}" if more else "")
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == want


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], PAGES)).count() == 0


def test_whole_table(spark, sf001):
    """The pages' articles are marked, so a pattern can cut them out as well."""
    got = {r.page_id: r.text for r in page_texts(spark, sf001).collect()}
    for r in spark.read.parquet(f"{sf001}/pages.parquet").collect():
        article = re.search(r"<article>(.*)</article>", r.html, re.S).group(1)
        assert got[r.page_id] == " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())
