"""Main text of made-up pages, and of a table's pages against a plain reading of their markup."""

import os
import re
import time
from html import unescape

from quarry.llm import page_text as pt


def test_marked_parts_markup_and_references():
    html = ("<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var a='</p><p>x</p>';</script></head><body><header>top</header>"
            "<nav><ul><li>Home</li></ul></nav><!-- <p>no</p> --><div class='ad big'>buy <div>now</div> here</div><article><h1>A &amp; B</h1>"
            "<p>one\n two<br>three <b>fo</b>ur<p title=\"a>b\">&lt;five&gt; &amp;amp; 2 < 3</p><div id=comments><p>nice!</p></div><form>f</form></article>"
            "<aside>side</aside><footer>end</footer>")
    assert pt.main_text(html, None) == "A & B\n\none two three four\n\n<five> &amp; 2 < 3"
    assert pt.main_text("", None) == "" and pt.main_text("<nav>never closed<article><p>kept", None) == "kept"
    assert pt.main_text("<p>a<p>b", None) == "a\n\nb" and pt.main_text("<" * 50000 + "a '" * 50000, None).startswith("<<")


def test_class_names_of_wrappers_and_articles_lose_no_text(spark):
    assert pt.main_text('<div class="layout has-sidebar"><p>story</p><div class="sidebar">side</div></div>', None) == "story"
    assert pt.main_text('<article class="post has-comments comments-open"><header class="entry-header"><h1>Head</h1></header><p>story</p>'
                        '<div class="comments">nice</div></article>', None) == "Head\n\nstory"
    assert pt.main_text('<head><meta charset=x><body class="search has-menu"><p>story', None) == "story"
    page = lambda i: f'<div class="top">Daily News</div><div class="share-page"><p>Town paper</p><p>Story {i}.</p></div>'
    df = spark.createDataFrame([(f"http://a.example/{i}", page(i)) for i in range(8)], "url string, html string")
    assert sorted(r["text"] for r in pt.with_main_text(df).collect()) == [f"Story {i}." for i in range(8)]


def test_formulas_pictures_and_forms_lose_no_text():
    assert pt.main_text("<p>one<svg/> two</p><p>three</p><svg><text>x</text></svg><p>four", None) == "one two\n\nthree\n\nfour"
    assert pt.main_text("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> hold.", None) == "Let x=2 hold."
    assert pt.main_text('<body><form id="aspnetForm"><div><p>story</p></div></form></body>', None) == "story"
    assert pt.main_text('<p>story</p><form><p>your name</p></form>', None) == "story"


def test_class_names_of_content_are_no_marks():
    page = '<div class="{}"><p>part</p></div><p>story</p>'
    for name in ("form-factor", "related-work", "share-price", "notice-period"):
        assert pt.main_text(page.format(name), None) == "part\n\nstory"
    for name in ("contact-form", "related-posts", "share", "box alert", "search_box", "ad-slot"):
        assert pt.main_text(page.format(name), None) == "story"


def test_a_teaser_in_an_article_does_not_hide_the_story():
    story = "<p>The story goes on and on.</p>" * 9
    assert pt.main_text(f"<div>{story}</div><article><p>Read more here.</p></article>", None).count("goes on") == 9
    assert pt.main_text(f"<p>By us</p><article>{story}</article>", None).startswith("The story")


def test_unclosed_elements_take_linear_time():
    start = time.perf_counter()
    assert pt.main_text("<select><b>a" * 60_000, None).startswith("aa")
    assert time.perf_counter() - start < 5


def test_shared_template_is_dropped_on_pages_without_marks(spark):
    page = lambda i: f"<div class=x1>Daily News of Town</div><div class=x2><p>Story {i} begins.</p><p>It ends {i * i}.</p></div><div class=x3>All rights kept</div>"
    rows = [(i, f"http://News.example.com/{i}", page(i), "clash") for i in range(12)]
    rows += [(20, None, None, "x"), (21, "odd", "", "x"), (22, "https://one.example.com:80/a", page(3), "x"), (3, rows[3][1], rows[3][2], "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(((r["page_id"], r["text"]) for r in pt.with_main_text(df).collect()))
    want = [(i, f"Story {i} begins.\n\nIt ends {i * i}.") for i in range(12)] + [(3, "Story 3 begins.\n\nIt ends 9."), (20, ""), (21, "")]
    want.append((22, "Daily News of Town\n\nStory 3 begins.\n\nIt ends 9.\n\nAll rights kept"))
    assert got == sorted(want)
    assert pt.with_main_text(df.limit(0)).count() == 0


def test_articles_of_the_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    html = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = pt.page_texts(spark, folder).collect()
    assert len(rows) == len(html)
    for row in rows:
        own = re.search(r"<article>(.*)</article>", html[row["page_id"]], re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]+>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", own)]
        assert row["text"] == "\n\n".join(filter(None, blocks)) and row["n_chars"] == len(row["text"])


def test_classes_out_of_order_or_crossing_form_no_slots():
    # 1 2 3 enclose 4 5; 6 7 change places; 8 9 cross the larger class
    classes = {1: 10, 2: 10, 3: 10, 4: 20, 5: 20, 6: 30, 7: 30, 8: 40, 9: 40}
    slots, nested = pt.nest([1, 0, 4, 0, 5, 4, 5, 8, 2, 9, 0, 6, 7, 7, 6, 3, 0], classes)
    assert set(nested) == {10, 20}
    assert [slots[n] for n in (1, 3, 10, 16)] == [(10, 0), (20, 0), (10, 1), (0, 0)]
    assert pt.nest([], classes) == ([], {})


def test_slots_of_links_are_left_out_on_pages_without_marks(spark):
    page = lambda i: (f'<div class=a1><a href=/{i}>Buy thing {i} today</a></div><div class=b2><h1>Head {i}</h1><p>Story {i} with <a href=x>a link</a>.</p>'
                      f'<div class=c3><a href=/n{i}>Next: tale {i}</a></div></div><div class=d4>By writer {i}</div>')
    df = spark.createDataFrame([(f"http://a.example/{i}", page(i)) for i in range(9)] + [("http://b.example", page(1))], "url string, html string")
    got = {(r["url"], r["text"]) for r in pt.with_main_text(df).collect()}
    alone = "Buy thing 1 today\n\nHead 1\n\nStory 1 with a link.\n\nNext: tale 1\n\nBy writer 1"
    assert got == {(f"http://a.example/{i}", f"Head {i}\n\nStory {i} with a link.\n\nBy writer {i}") for i in range(9)} | {("http://b.example", alone)}
