"""Main texts of pages, and archives written and read back."""

import gzip
import hashlib
import os
import time

from gustline.llm.page_text import extract_text, main_text
from gustline.llm.warc_archive import read_archives, write_archives

BODY = "<p>A first paragraph with quite some words in it, and an <b>im</b>portant one.</p><p>Then &lt;another&gt;&nbsp;one,\n which is   long enough as well.</p>"
TEXT = "A first paragraph with quite some words in it, and an important one. Then <another> one, which is long enough as well."


def test_main_text_leaves_out_the_frame():
    noise = "<p>Words that say little but are many. </p>" * 20
    page = (f'<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice">{noise}</div>'
            f'<article><h1>Title</h1>{BODY}<aside>{noise}</aside><form>Sign up</form><script>var a="</p>";</script></article>'
            f'<section id="comments">{noise}</section><footer>&copy; x</footer></body></html>')
    assert main_text(page) == f"Title {TEXT}"
    assert main_text(page.replace("article", "div")) == f"Title {TEXT}"


def test_text_split_over_blocks_stays_whole():
    paragraphs = [f"Paragraph {i} has quite some words in it, as many as any other one on this page." for i in range(15)]
    first, second = ("".join(f"<p>{p}</p>" for p in part) for part in (paragraphs[:10], paragraphs[10:]))
    links = "<ul>" + '<li><a href="/">Elsewhere</a></li>' * 9 + "</ul>"
    page = f"<body><h1>The title</h1><div>{first}</div><h3>Popular</h3>{links}<h2>More</h2><div>{second}</div>{links}</body>"
    assert main_text(page) == " ".join(["The title", *paragraphs[:10], "More", *paragraphs[10:]])
    assert main_text(f"<body><h1>The title</h1><div>{first}</div><div>{second}</div></body>") == " ".join(["The title", *paragraphs])
    assert main_text(f"<body><div>{first}</div>{paragraphs[10]}<div>{second}</div></body>") == " ".join([*paragraphs[:11], *paragraphs[10:]])


def test_names_within_the_text_take_nothing_from_it():
    inner = (f'<header class="entry-header"><h1>Title</h1></header>{BODY}<h2 id="social-history">Social history</h2>{BODY}'
             f'<section id="related-work"><h2 id="search">Search</h2>{BODY}</section><div class="alert-levels">{BODY}</div>')
    around = '<div class="related-posts"><p>Read this too</p></div><div class="share"><p>Tell others</p></div><div id="comments"><p>Nice one</p></div>'
    text = f"Title {TEXT} Social history {TEXT} Search {TEXT} {TEXT}"
    for tag in ("article", "main", "div"):
        assert main_text(f'<body><header class="site-header"><h1>Site</h1></header><{tag}>{inner}{around}</{tag}></body>') == text
    parted = f'<body><div><header class="entry-header"><h1>Title</h1></header><div>{BODY}</div></div></body>'
    assert main_text(parted) == f"Title {TEXT}"


def test_odd_pages():
    assert [main_text(h) for h in (None, "", "<p", "<!-- only", "<html></html>")] == [""] * 5
    assert main_text("plain words") == "plain words"
    assert main_text("<article><p>cut off <b>here") == "cut off here"
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_pages_pass_through(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", f"<article>{BODY}</article>", "y"), (2, "u", f"<article>{BODY}</article>", "y")], "page_id long, url string, html string, text string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in extract_text(pages).collect()) == [(1, "", 0), (2, TEXT, len(TEXT)), (2, TEXT, len(TEXT))]
    assert extract_text(pages.limit(0)).collect() == []


def test_archives_round_trip_and_repeat_exactly(spark, tmp_dir):
    long = "é" * 600
    rows = [(1, "http://a/ b", long), (2, "http://b", long), (3, None, "short"), (4, "u", "short"), (5, "u", None), (None, "u", "x" * 3000), (9, "u", long), (10, "u", "\r\n\r\n" * 500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for name in ("one", "two"):
        os.makedirs(f"{tmp_dir}/{name}")
        write_archives(pages.repartition(3), f"{tmp_dir}/{name}", shard_bytes=3000, file_bytes=400)
    files = [{f: open(f"{tmp_dir}/{n}/{f}", "rb").read() for f in os.listdir(f"{tmp_dir}/{n}") if f.endswith(".warc.gz")} for n in ("one", "two")]
    assert files[0] == files[1] and len(files[0]) > 1
    assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\n") for data in files[0].values())
    got = {r.page_id: tuple(r)[1:] for r in read_archives(spark, f"{tmp_dir}/one").collect()}
    digest = lambda html: hashlib.sha1((html or "").encode()).hexdigest()
    assert got == {i: (len((h or "").encode()), digest(h), "revisit" if i in (1, 2) else "response", 9 if i in (1, 2) else None) for i, _, h in rows}


def test_archives_take_ids_of_any_width(spark, tmp_dir):
    ids = [-2**63, -1, 0, 2**63 - 1]
    write_archives(spark.createDataFrame([(i, "u", "x" * 900) for i in ids], "page_id long, url string, html string"), tmp_dir, shard_bytes=1000)
    assert sorted(r.page_id for r in read_archives(spark, tmp_dir).collect()) == ids


def test_no_pages_give_an_empty_archive(spark, tmp_dir):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), tmp_dir)
    assert read_archives(spark, tmp_dir).collect() == []


def test_drawings_and_reader_comments_take_no_text_along():
    page = ("<body><article><h1>Title</h1><svg/><p>First words.</p><svg viewBox='0 0 1 1' /><p>Second words.</p><svg><path d='x'/></svg><p>Third.</p>{}</article></body>")
    for block in ("", '<section class="reader-comments"><p>Nice!</p></section>', '<ol class="commentlist"><li>Nice!</li></ol>', '<div id="respond"><p>Nice!</p></div>'):
        assert main_text(page.format(block)) == "Title First words. Second words. Third."


def test_end_tags_without_a_beginning_cost_nothing():
    began = time.monotonic()
    assert main_text("<body><article>" + "<div>" * 16_000 + "Words here." + "</li>" * 16_000 + "</article></body>") == "Words here."
    assert time.monotonic() - began < 5
