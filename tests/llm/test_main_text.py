"""Main text of web pages. All pages are made up for the tests."""

import pytest

from martforge.llm.main_text import WINDOW, extract_main_text, page_text, text_passages
from martforge.llm.queries import page_texts

FIRST = "The river rose for three days before anyone in the valley thought of moving the sheep uphill."
SECOND = "By the fourth morning the lower road was gone, and the post came by boat from the old mill."
LAST = "It never rose again."
MENU = '<ul class="x"><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">Sport</a></li></ul>'
ARTICLE = f"<h1>High water</h1><p>{FIRST}</p><p>{SECOND}</p><p>{LAST}</p>"
TEXT = f"High water\n{FIRST}\n{SECOND}\n{LAST}"

PAGES = {
    "marked article": f"<html><head><title>t</title><style>p {{}}</style></head><body><nav>{MENU}</nav>"
                      f"<div class='ad'>Buy boots</div><article>{ARTICLE}</article><footer>Imprint</footer></body>",
    "plain containers": f"<body><div>{MENU}</div><div><div>{ARTICLE}</div></div><div><table><tr><td>Rain: 4 mm"
                        "</td></tr></table></div></body>",
    "advert inside": f"<body><div><h1>High water</h1><p>{FIRST}</p><div class='ad-slot'>Buy boots today, and dry "
                     f"socks for the whole family</div><p>{SECOND}</p><p>{LAST}</p></div></body>",
    "reader comments": f"<main><article>{ARTICLE}</article><section id='comments'><article class='comment'><p>{FIRST}"
                       f"</p></article></section></main>",
    "form around the page": f"<form id='page'><main>{ARTICLE}</main></form>",
    "menu never closed": f"<nav>{MENU}<article>{ARTICLE}</article>",
    "article header": f"<article><header><h1>High water</h1><p>By a reporter</p></header><p>{FIRST}</p><p>{SECOND}"
                      f"</p><p>{LAST}</p></article>",
    "script with tags": f"<body><script>var t = '<p>{FIRST}</p>';</script><div>{ARTICLE}</div><script>unfinished",
    "marks left open": f"<div><h1>High water</h1><p><b>{FIRST}<br><p>{SECOND}<p>{LAST}</div><!-- cut off <p>{FIRST}",
    "linked headline": f"<article><h1><a href='/1'>High water</a></h1><p>{FIRST}</p><p>{SECOND}</p><p>{LAST}</p></article>",
    "describing class": f"<body class='ad'><div class='with-sidebar'>{ARTICLE}</div><div class='leftSidebar'>{FIRST}</div>",
    "cookie notice": f"<div role='alert'>{FIRST}</div><div hidden>{SECOND}</div><div>{ARTICLE}</div>",
}


@pytest.mark.parametrize("name", PAGES)
def test_only_the_article_stays(name):
    assert page_text(PAGES[name]) == TEXT


def test_references_and_white_space():
    html = "<article><p>Fish &amp;\n\n chips&nbsp;&lt;b&gt; caf&#233; <i>now</i>here<br>there</p><p> \t </p></article>"
    assert page_text(html) == "Fish & chips <b> café nowhere there"


def test_short_and_missing_articles():
    assert page_text("<nav>Menu</nav><article><h1>Yes.</h1></article>") == "Yes."
    assert page_text("no markup at all") == "no markup at all"
    assert page_text("<") == "<"
    for html in ("", "<p>", "<!--", "</div></div>", f"<nav>{MENU}</nav>", "<a href='x'>only a link</a>"):
        assert page_text(html) == ""


def test_passages_equal_a_plain_reading_of_the_rule():
    import random
    chosen = random.Random(5)
    for _ in range(300):
        lengths = [chosen.choice([0, 0, 0, 5, 90, 200]) for _ in range(chosen.randint(1, 30))]
        filled = [i for i, length in enumerate(lengths) if length]
        groups = []
        for i in filled:
            if groups and i - groups[-1][-1] <= WINDOW:
                groups[-1].append(i)
            else:
                groups.append([i])
        peak = [max(sum(lengths[i:i + WINDOW]) for i in range(max(g[0] - WINDOW + 1, 0), g[-1] + 1)) for g in groups]
        expected = [(g[0], g[-1] + 1) for g, p in zip(groups, peak) if p >= min(150, max(peak))]
        assert text_passages(lengths) == expected


def test_every_row_of_a_table_is_answered(spark, table):
    long_page = "<article>" + "".join(f"<p>{FIRST} {i}</p>" for i in range(30_000)) + "</article>"
    rows = [(1, "u", PAGES["marked article"], "clash"), (1, "u", PAGES["marked article"], "clash"), (2, None, None, None),
            (3, "v", "", "x"), (None, "w", long_page, "x")]
    folder = table(pages=(rows, "page_id long, url string, html string, text string"))
    got = sorted(page_texts(spark, folder).collect(), key=lambda row: (row.page_id is None, row.page_id or 0))
    assert [(r.page_id, r.url, r.n_chars) for r in got[:4]] == [
        (1, "u", len(TEXT)), (1, "u", len(TEXT)), (2, None, 0), (3, "v", 0)]
    assert got[0].text == TEXT and got[4].text.count("\n") == 29_999
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(empty).columns == ["page_id", "url", "text"] and extract_main_text(empty).count() == 0
