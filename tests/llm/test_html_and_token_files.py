"""Main text of made-up pages, and token files read back."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tavola.llm.html_text import extract_text, main_text
from tavola.llm.token_files import read_token_files, token_index, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/x">x</a></li></ul></nav><!-- <p>gone</p> -->
<div class="ad">Buy!</div><article><header><h1>Head &amp; line</h1></header><p>One<br>two  <b>three<p>Four &lt; 5 &#233;
<div class="comments"><p>First!</p></div><p>Last</p></article><aside>Side</aside>
<div class='cookie-notice'>We use cookies</div><form><p>Name</p></form><footer>&copy; x</footer>"""


def test_an_article_keeps_its_text_alone():
    assert main_text(ARTICLE) == "Head & line\n\nOne two three\n\nFour < 5 é\n\nLast"


def test_pages_without_an_article_are_judged_by_their_blocks():
    prose = "It was the best of the times and it was the worst of the times, as they say in the book that is on the table."
    page = (f'<div><a href="/a">Home page</a> <a href="/b">All of the news</a></div><h1>Title</h1><p>{prose}</p><p>Yes.</p>'
            f"<p>{prose}</p><div>Copyright</div>")
    assert main_text(page) == f"{prose}\n\nYes.\n\n{prose}"


def test_page_wide_elements_do_not_condemn_an_article():
    article = "<article><h1>Title</h1><p>Text</p><ul><li><a href='/a'>Other page</a></li></ul></article>"
    for start in ("<form>", "<body class='has-sidebar'>", "<html class='no-banner'><body id=menu><form class='search'>"):
        assert main_text(f"{start}{article}") == "Title\n\nText"


def test_long_prose_outweighs_the_name_of_what_holds_it():
    prose = "It was the best of the times and it was the worst of the times, as they say in the book that is on the table. " * 2
    page = "<div class='with sidebar'><p>Buy now</p><p>{}</p><p style='x'>Log in</p></div><div hidden><p>{}</p></div>"
    assert main_text(page.format(prose, prose)) == prose.strip()


def test_odd_pages(spark):
    pages = [None, "", "<", "a <b", "<p>" * 3000, "<article>x", "<script>never closed <p>x", "<article>" + "word " * 100000]
    table = spark.createDataFrame([(i, p, "clash") for i, p in enumerate(pages)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract_text(table).collect()}
    assert found == {0: "", 1: "", 2: "", 3: "", 4: "", 5: "x", 6: "", 7: ("word " * 100000).strip()}
    assert extract_text(table.where("false")).count() == 0


def test_token_files_give_back_what_the_library_encodes(spark, scratch):
    texts = {7: "Hello there, it's  fine\n\n", 3: None, 5: "", 12: "é😀 <|endoftext|> x" * 50, 9: "   \n x"}
    library = Tokenizer.from_file(TOKENIZER)
    library.encode_special_tokens = True
    write_token_files(spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, ids int"),
                      f"{scratch}/tokens", TOKENIZER, end_id=2)
    rows = {r.doc_id: r for r in token_index(spark, f"{scratch}/tokens").collect()}
    start = 0
    for i in sorted(texts):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert read_token_files(spark, f"{scratch}/tokens").where("doc_id = 5").first().ids == [2]


def test_no_documents_give_no_index(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", TOKENIZER, 2)
    assert token_index(spark, f"{scratch}/none").count() == 0
