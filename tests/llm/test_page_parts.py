"""What belongs to a page's main text and what doesn't. All pages are made up for the tests."""

import pytest

from tavola.llm.html_text import main_text

LONG = "This is a long remark about the matter that was written by one of the readers of the page and it goes on for a while. " * 3
STORY = "The council has decided that the old bridge in the centre of the town will be closed for most of the year."
ARTICLE = f"<article><h1>The bridge</h1><p>{STORY}</p></article>"
TEXT = f"The bridge\n\n{STORY}"


@pytest.mark.parametrize("page, text", [
    (f"{ARTICLE}<div class='comments'><p>{LONG}</p></div>", TEXT),
    (f"<div class='cookie-notice'><p>{LONG}</p></div>{ARTICLE}", TEXT),
    (f"{ARTICLE}<aside><p>{LONG}</p></aside><footer><p>{LONG}</p></footer>", TEXT),
    (f"{ARTICLE}<form><label>Name</label><p>{LONG}</p></form>", TEXT),
    (f"<article><h1>The bridge</h1><p>{STORY}</p><form><label>Mail</label><p>We never share it.</p></form></article>", TEXT),
    (f"<body class='has-sidebar'><form><div class='menu-wrapper'>{ARTICLE}</div></form></body>", TEXT),
    (f"<article><h1><a href='/b'>The bridge</a></h1><p>{STORY}</p></article>", TEXT),
    (f"<article><p>{STORY}</p><p>See <a>the full annual report</a>.</p></article>", f"{STORY}\n\nSee the full annual report."),
    (f"<article><p>{STORY}</p><p><a>Home</a> | <a>News</a></p><ul><li><a>More</a></li><li>A point</li></ul></article>", f"{STORY}\n\nA point"),
    ("<article><p>So <math><mi>x</mi></math> is even.</p></article>", "So x is even."),
    (f"<aside><article><p>{LONG}</p></article></aside><article><p>{STORY * 5}</p></article>", STORY * 5),
    (f"<ul><li><a>Home</a></li></ul><h1>The bridge</h1><p>{STORY * 2}</p><p>It is old.</p><p>{STORY * 3}</p><p>Imprint</p>",
     f"{STORY * 2}\n\nIt is old.\n\n{STORY * 3}"),
])
def test_parts(page, text):
    assert main_text(page) == text


def test_other_languages():
    for story in ("Городской совет решил закрыть старый мост в центре города почти на весь год, сообщили вчера в мэрии.",
                  "市議会は、町の中心部にある古い橋をほぼ一年間閉鎖することを決めた。工事は来月から始まる予定だと発表した。"):
        page = f"<div><a href='/'>Home</a></div><h1>{story[:9]}</h1><p>{story}</p><p>{story[:12]}</p><p>{story * 2}</p><div>©</div>"
        assert main_text(page) == "\n\n".join([story, story[:12], story * 2])
