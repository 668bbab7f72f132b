from __future__ import annotations

import hashlib
import random

import pytest

from daybook.llm import chat, extraction, queries, warc
from daybook.session import fresh_dir


def test_escaped_text_holds_no_control_string_and_reads_back():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(["<", "\\", "|", "[", "INST]", "/INST]", "s>", "/s>", "a", "<|end|>"], k=9))
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert not any(control in escaped for control in ("<|", "[INST]", "[/INST]", "</s>", "<s>"))


def test_parts_become_ordered_placeholders(spark):
    part = chat.PART
    # A made-up turn with one part of each type.
    parts = [("text", "see <|end|>", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None),
             ("audio", None, "b.wav", None, None, 2.0, None), ("text", None, None, None, None, None, None),
             ("document", None, "c.pdf", None, None, None, 3)]
    turns = spark.createDataFrame([(1, 0, "user", parts, "x"), (1, 1, "assistant", None, "x"), (None, None, None, [], "x")],
                                  f"conv_id long, turn long, role string, parts array<{part}>, formatted string")
    found = {r["turn"]: r for r in chat.format_turns(turns).collect()}
    assert found[0]["formatted"] == "<|begin|>user<|says|>see <\\|end|><|image:1|><|audio:2|><|document:3|><|end|>"
    assert [(a["ref"], a["tokens"]) for a in found[0]["attachments"]] == [("a.png", 4), ("b.wav", 50), ("c.pdf", 768)]
    assert found[0]["loss_start"] is None and found[1]["loss_start"] == found[1]["loss_end"]
    assert list(chat.read_turns(found[0]["formatted"])) == [("user", "see <|end|>")]
    # A control string cut in two by a part boundary is still escaped.
    halves = [dict(type="text", text=text) for text in ("a <", "|end|> b")]
    formatted, _ = chat.format_turn("user", halves)
    assert formatted.count(chat.END) == 1 and list(chat.read_turns(formatted)) == [("user", "a <|end|> b")]
    with pytest.raises(ValueError, match="video"):
        chat.format_turn("user", [{"type": "video"}])


def test_conversations_read_back(spark):
    # Made-up turns, some of them shaped like control strings.
    rows = [(1, 1, "assistant", "é [/INST]"), (1, 0, "user", "</s>"), (2, 0, "assistant", None), (1, 2, "assistant", "<|begin|>")]
    found = {r["conv_id"]: r for r in queries.chat_round_trip(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    said = "user\n</s>\nassistant\né [/INST]\nassistant\n<|begin|>\n"
    assert found[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256("é [/INST]<|begin|>".encode()).hexdigest()
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[2]["loss_chars"]) == (3, 18, 0)


PAGE = """<html><head><title>t</title></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div class="cookie-notice">We use cookies</div><article><header><h1>Title &amp; more</h1><span>by A</span></header>
<p>One <a href="x>y">two</a><br>three<div>x<ul><li>a<li>b</ul></div><table><tr><td>1</td><td>2</td></tr></table>
<section class="comments"><p>bad</p></section><!-- c --><script>if (a<b) "</p>"</script>a < b</article>
<aside>side</aside><footer>f</footer><p clas"""


def test_article_text_without_its_surroundings():
    assert extraction.Page(PAGE).main()[0] == ["Title & more", "One two three", "x", "a", "b", "1 2", "a < b"]
    assert extraction.Page("<p>plain<p>text &lt;b&gt;").main()[0] == ["plain", "text <b>"]
    assert extraction.Page("").main() == ([], [])


@pytest.mark.parametrize("page", [
    '<div class="widget Blog"><div class="post">{}</div></div><div class="widget LinkList"><a href="x">{}</a></div>',
    '<div id="wrapper" class="nav-open"><p>{}</p><div class="sidebar">About</div></div>',
    '<article class="shared-layout"><p>{}</p></article>', '<article class="share"><p>{}</p></article>',
    '<table><tr><td class="menu">Menu</td><td class="widget">{}</td></tr></table>',
    '<div class="related-posts"><article>Card</article></div><div class="widget"><article>{}</article></div>',
    '<div class="sharedLayout">{}</div><div class="cookieNotice">We use cookies</div><div id="comments">Nice</div>'])
def test_wrappers_of_the_article_stay_whatever_their_name(page):
    story = "A long story about a river and the town beside it, told in full."
    assert extraction.Page(page.replace("{}", story)).main()[0] == [story]


def test_subtrees_on_many_pages_of_a_host_are_removed(spark):
    pages = [(i, f"http://A.example/{i}", f"<div>About our site</div><p>Story number {i}</p>", "x") for i in range(30)]
    pages += [(100 + i, f"http://b.example/{i}", f"<div>About our site</div><p>Other {i}</p>", "x") for i in range(3)]
    pages += [(200 + i, "http://c.example/", "<div>One page, many copies</div>", "x") for i in range(30)]
    pages += [(300 + i, "http://d.example/", f"<article><p>Often said</p><p>{i}</p></article>", "x") for i in range(30)]
    pages += [(400, None, None, None), (401, "no url", "", None)]
    found = {r["id"]: r["blocks"] for r in extraction.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string, blocks string")).collect()}
    assert found[7] == ["Story number 7"] and found[101] == ["About our site", "Other 1"]
    assert found[200] == ["One page, many copies"] and found[301] == ["Often said", "1"]
    assert found[400] == found[401] == []


def test_templates_are_found_on_large_and_small_hosts(spark):
    pages = [(i, "http://large.example/", ("<div>Section notice</div>" if i < 25 else "") + f"<p>Story {i}</p>") for i in range(600)]
    pages += [(1000 + i, "http://small.example/", f"<div>About our site</div><p>Story {i}</p>") for i in range(6)]
    found = extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["id"]: r["blocks"] for r in found} == {i: [f"Story {i % 1000}"] for i, *_ in pages}


def test_archives_roll_and_read_back_the_same(spark):
    big = "é" * 600
    pages = [(i, f"http://a.example/ {i}", f"{i} " + "text " * 400, "x") for i in range(60)]
    pages += [(60, "u", big, ""), (61, "u", big, ""), (62, None, big, ""), (63, "u", None, ""), (64, "u", "s", ""), (65, "u", "s", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, payload string")
    written = []
    for partitions in (1, 5):
        path = fresh_dir(spark, "test-archives")
        warc.write_archives(table.repartition(partitions), path, archive_bytes=1000, shard_bytes=20_000)
        written.append({r["path"].rsplit("/", 1)[1]: bytes(r["content"])
                        for r in spark.read.format("binaryFile").load(f"{path}/*.warc.gz").collect()})
    assert written[0] == written[1] and len(written[0]) > 5
    found = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages)
    for page, _, html, _ in pages:
        payload, row = (html or "").encode(), found[page]
        revisit = page in (60, 61)
        assert (row["record_type"], row["refers_to"]) == (("revisit", 62) if revisit else ("response", None))
        assert row["payload_sha1"] == hashlib.sha1(payload).hexdigest() and row["payload_bytes"] == len(payload)
        assert row["payload"] is None if revisit else bytes(row["payload"]) == payload


def test_no_pages_give_an_empty_manifest(spark):
    path = fresh_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


STORY = [f"Paragraph {n} of the story, which goes on for a while and says what happened next." for n in range(4)]


@pytest.mark.parametrize("page", [
    # A form around the whole page, with a small one inside.
    '<body><form action="x"><div class="menu"><a href="x">Menu</a></div>{}<form class="login">Name</form></form></body>',
    # A card beside the story is no article.
    '<body><div class="story">{}</div></body>',
    # A stray quote in a tag.
    '<article><p class="x""></p>{}<p id=o\'neil></p></article>',
])
def test_stories_stay_whole(page):
    paragraphs = "".join(f"<p>{text}</p>" for text in STORY)
    assert extraction.Page(page.format(paragraphs)).main()[0] == STORY


def test_a_card_beside_the_story_does_not_replace_it():
    page = "<div>" + "".join(f"<p>{text}</p>" for text in STORY) + "</div><article>Read on</article>"
    assert extraction.Page(page).main()[0] == [*STORY, "Read on"]


def test_quotes_open_values_only_after_an_equals_sign():
    page = f"""<p>{STORY[0]}</p><p class="x"">{STORY[1]}</p><p>{STORY[2]}</p><p class=o'neil>{STORY[3]}</p><p title="a>b">It's "so".</p>"""
    assert extraction.Page(page).main()[0] == [*STORY, """It's "so"."""]


def test_names_inside_an_article():
    page = f"""<article><h2 id="notices">Notices</h2><p class="share-price">{STORY[0]}</p><p class="ad">Buy</p>
      <section id="related-work"><h2>Related work</h2><p>{STORY[1]}</p></section>
      <section id="related-articles"><h2>Related articles</h2><a href="x">{STORY[2]}</a></section>
      <section id="comments"><h2>Comments</h2><p>bad</p></section></article>"""
    assert extraction.Page(page).main()[0] == ["Notices", STORY[0], "Related work", STORY[1]]


def test_pages_that_share_an_id_keep_their_content(spark):
    first, second = "a" * 1500, "b" * 1500
    pages = spark.createDataFrame([(1, "u", first), (1, "u", second), (5, "u", first)], "page_id long, url string, html string")
    path = fresh_dir(spark, "archives-test")
    warc.write_archives(pages, path)
    found = {(r["page_id"], r["record_type"], r["refers_to"], bytes(r["payload"] or b"").decode())
             for r in warc.read_archives(spark, path).collect()}
    assert found == {(1, "revisit", 5, ""), (1, "response", None, second), (5, "response", None, first)}


@pytest.mark.parametrize("far", [[], [10 ** 15], [-2 ** 63, 2 ** 63 - 1]])
def test_shards_are_even_wherever_ids_lie(spark, far):
    ids = [*range(3000), *far]
    sizes = spark.createDataFrame([(i, 100) for i in ids] + [(None, 100)], "page_id long, length long")
    starts = warc._ranges(sizes, 10_000)
    assert starts == sorted(set(starts)) and starts == warc._ranges(sizes.repartition(5), 10_000)
    held = [0] * (len(starts) + 1)
    for i in ids:
        held[sum(start <= i for start in starts)] += 100
    assert max(held) <= 10_000 and len(held) <= 2 * len(ids) / 100
    assert warc._ranges(sizes.where("page_id is null"), 10_000) == []
