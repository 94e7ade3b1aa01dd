"""URL filters, page text, chat formatting and packing on small made-up rows."""

import html
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnscope.llm.chat_format import ChatTemplate, format_chats, read_chat
from txnscope.llm.html_extraction import extract_main_text, main_text
from txnscope.llm.page_structure import read_page
from txnscope.llm.queries import pack_texts
from txnscope.llm.sequence_packing import pack_pieces, plan_packing, sequence_tokens, tokenize_documents
from txnscope.llm.tokens import WordTokenizer
from txnscope.llm.url_filters import UrlRule, file_by_rarest_token, judge_urls

RULES = [UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"), UrlRule("block", "org/a*z/"), UrlRule("block", "*/login/")]


def test_longest_fitting_rule_decides(spark):
    cases = {
        "http://WWW.Example.NET/en/1?x": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?q=/en/": ("example.net", "", None, "allow"),
        "https://a.org/a1/2z/x#y": ("a.org", "/a1/2z/x", "org/a*z/", "block"),
        "https://a.com/x/login/": ("a.com", "/x/login/", None, "allow"),
        "https://a.com/login/": ("a.com", "/login/", "*/login/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, url, "taken") for k, url in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, RULES).collect()}
    assert found == dict(enumerate(cases.values()))
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert file_by_rarest_token(RULES[:2], {"net": 9, "example": 5, "en": 1}) == {"net": [0], "en": [1]}


def page(body, klass="post-17"):
    return f"<html><head><title>t</title></head><body><nav><p>Menu with quite some words in it</p></nav><div class='{klass}'>{body}</div><aside>Side</aside></body></html>"


def test_main_text_follows_the_host(spark):
    long = "<p>Some &amp; more\n text</p><script>var x = '<p>no</p>'</script><p>Second <b>bold</b><br>line"
    rows = [
        (1, "http://a.com/1", page(long)), (2, "http://a.com/2", page(long * 3)),
        # Little text where the host's pages have theirs, and much elsewhere.
        (3, "http://a.com/3", page("<p>Short.</p>") + "<section><p>" + "Other words. " * 40 + "</p></section>"),
        (4, "http://b.com/", None), (5, None, "plain text only"), (6, "http://b.com/", "<p>un<closed 'quote <i>text"), (6, "http://b.com/", "<p>un<closed 'quote <i>text"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("taken"))
    found = [(r.page_id, r.text) for r in extract_main_text(pages).orderBy("page_id").collect()]
    assert found[0] == (1, "Some & more text\nSecond bold\nline")
    assert found[2] == (3, "Short.")
    assert found[3:5] == [(4, ""), (5, "plain text only")]
    assert found[5] == found[6]
    assert extract_main_text(pages.limit(0)).count() == 0


def page_text(source):
    return main_text(read_page(source), None)


def test_wrappers_with_boilerplate_words_keep_the_article():
    story, aside = "Words of the story run on. " * 20, "Buy this. " * 5
    beside = f'<div class="sidebar"><p>{aside}</p></div><div class="primary-sidebar"><p>{aside}</p></div>'
    for tag, names in [("div", "content-sidebar-wrap"), ("div", "site with-sidebar"), ("form", "page"), ("div", "widget"), ("div", "has-comments")]:
        for body in (f"<article><p>{story}</p></article>", f"<div><p>{story}</p></div>"):
            assert page_text(f'<body><{tag} class="{names}">{body}{beside}</{tag}</body>') == story.strip(), (tag, names, body)
    part = '<div class="x-widget x-widget-text"><p>{}</p></div>'
    shared = '<div class="x-widget x-widget-share-buttons"><p>Share it</p></div>'
    parts = "".join(part.format(f"Part {k} of the story") for k in range(5))
    assert page_text(f"<body><article>{parts}{shared}</article></body>").split("\n") == [f"Part {k} of the story" for k in range(5)]
    assert page_text(f"<body><nav><a>Menu</a><main><p>{story}</p></main></body>") == story.strip()


@pytest.mark.parametrize(("source", "text"), [
    ("<p>See <img src=x> this</p>", "See this"),
    ("<p>super<wbr>man <big>is</big> <script>x</script>here <button>Share</button>too</p>", "superman is here too"),
    ("<p title='a > b'>one</p><p class=x\"'>two</p><p>three <unclosed", "one\ntwo\nthree"),
])
def test_what_stands_in_a_line_does_not_end_its_block(source, text):
    assert page_text(source) == text


def test_a_notice_beside_the_article_stays_out():
    story, more, notice = "The story runs on. " * 9, "Its second part. " * 5, "© 2020 Firm. All rights reserved"
    found = read_page("".join(f"<div><p>{text}</p></div>" for text in (story, more, notice)))
    assert main_text(found, "/div") == f"{story.strip()}\n{more.strip()}"


def test_reading_time_grows_with_the_page():
    """Each of these took minutes when every broken tag was followed to the end of the page or up to its top."""
    started = time.monotonic()
    for broken in ("<a ", '<a b=">"', "<div>", "<!x", "<script></script", "<div></section>"):
        main_text(read_page(broken * 30_000), "/div/div")
    assert time.monotonic() - started < 20


def test_texts_come_back_from_random_layouts():
    """Made-up articles, wrapped in random markup that carries no text of its own."""
    draw = random.Random(5)
    words = ["plain", "é&<", "x > y", '"quoted"', "line\nbreak", "\xa0wide", "AT&amp;T"]
    inline = ["{}", "<b>{}</b>", "<span class='note-1'>{}</span>", "<img alt='a > b'>{}", "{}<!-- <p>no</p> -->", "<i>{}<script>no()</script></i>"]
    for _ in range(200):
        blocks = [[draw.choice(words) for _ in range(draw.randint(1, 30))] for _ in range(draw.randint(1, 8))]
        body = "".join(f"<p>{' '.join(draw.choice(inline).format(html.escape(w)) for w in block)}</p>\n" for block in blocks)
        wrapped = f"<html><head><title>No</title></head><body><nav><a href=x>No</a></nav><article><div>{body}</div></article><footer>No</footer></body></html>"
        assert page_text(wrapped) == "\n".join(" ".join(" ".join(block).split()) for block in blocks)


def test_long_comments_and_teasers_stay_out():
    story = "Words of the story run on."
    comments = f'<ol class="comment-list"><li class="comment"><article><p>{"I disagree. " * 90}</p></article></li></ol>'
    teasers = '<div class="related-posts"><article><p>Read on</p></article></div>'
    login = "<form><p>Your name</p></form>"
    assert page_text(f"<body><article><p>{story}</p></article>{comments}{teasers}{login}</body>") == story


def test_the_whole_article_is_taken(spark):
    long, short = "Much of the story. " * 30, "Less of the story. " * 18
    links, notice = "<div><a href='/'>Other stories of the day</a></div>", "<div>© Example</div>"
    headline = f"<h1>Headline</h1><p>Lead</p><div class='content'><p>{long}</p></div>"
    sections = f"<section class='a'><p>{long}</p></section><section class='b'><p>{short}</p></section>"
    bodies = {
        "a.com": (f"<article>{headline}</article><div>Other words</div>", ["Headline", "Lead", long]),
        "b.com": (f"<article>{sections}</article>{links}", [long, short]),
        "c.com": (f"<div class='post'>{headline}</div>{links}{notice}", ["Headline", "Lead", long]),
        "d.com": (f"<div class='post'>{sections}</div>{links}", [long, short]),
        "e.com": (f"<main><h1>Headline</h1><article>{sections}</article></main><div>Other words</div>", ["Headline", long, short]),
    }
    pages = spark.createDataFrame([(host, f"http://{host}/", f"<body>{body}</body>") for host, (body, _) in bodies.items()], "page_id string, url string, html string")
    found = {r.page_id: r.text.split("\n") for r in extract_main_text(pages).collect()}
    assert found == {host: [part.strip() for part in parts] for host, (_, parts) in bodies.items()}


def test_chats_read_back_unchanged(spark):
    """Texts made of control strings, marked ones, and pieces of them."""
    rng = random.Random(1)
    parts = [*ChatTemplate().control, "~", "<", "[", "|", "im_end|>", "\n", "é", "<~|im_end|>", "[~~INST]"]
    text = lambda: "".join(rng.choices(parts, k=rng.randint(0, 8)))
    rows = [(conv, turn, rng.choice(["user", "assistant", "sys\ntem", text()]), text()) for conv in range(80) for turn in range(4)]
    rows += [(900, 1, "assistant", "b"), (900, 0, "user", None), (901, 0, None, "x"), (902, 0, "assistant", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit("taken"))
    chats = format_chats(turns).withColumn("read", read_chat(F.array_join(F.transform("segments", lambda s: s["text"]), ""))).collect()
    expected = {}
    for conv, _, role, said in sorted(rows, key=lambda r: r[:2]):
        expected.setdefault(conv, []).append((role or "", said or ""))
    assert {r.conv_id: [tuple(t) for t in r.read] for r in chats} == expected
    order = {r.conv_id: r.valid_order for r in chats}
    assert (order[900], order[901], order[902]) == (True, False, False)
    learned = {r.conv_id: sum(s.loss for s in r.segments) for r in chats}
    assert learned == {conv: sum(role == "assistant" for role, _ in said) for conv, said in expected.items()}
    assert format_chats(turns.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_like_whole_texts(tokenizer_path):
    whole, by_word = Tokenizer.from_file(tokenizer_path), WordTokenizer(tokenizer_path)
    rng = random.Random(2)
    parts = ["a", "Bé", "ÿ", "Ñ", "é", "́", " ", "\n", "\t", " ", "\x1c", "'s", "'", "<|endoftext|>", "12", "İ", "ß", "漢", "&", "...", ".", "!?"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 10)))
        assert np.frombuffer(by_word.encode(text), dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_plans_fill_sequences():
    rng = random.Random(4)
    for capacity in (10, 64, 1000):
        counts = {rng.randint(1, capacity): rng.randint(1, 500) for _ in range(60)}
        plan = plan_packing(counts, capacity)
        sequences = {}
        placed = {length: [] for length in counts}
        for length, first, n, sequence, offset in plan.placed:
            placed[length] += range(first, first + n)
            for k in range(n):
                sequences.setdefault(sequence + k, []).append((offset, length))
        assert all(sorted(rows) == list(range(counts[length])) for length, rows in placed.items())
        for parts in sequences.values():
            end = 0
            for offset, length in sorted(parts):
                assert offset == end
                end += length
            assert end <= capacity
        assert len(sequences) == plan.sequences
        # First fit, a simple rule, needs hardly fewer.
        room = []
        for length in sorted((length for length, n in counts.items() for _ in range(n)), reverse=True):
            at = next((k for k, free in enumerate(room) if free >= length), None)
            if at is None:
                room.append(capacity - length)
            else:
                room[at] -= length
        assert plan.sequences <= 1.03 * len(room) + 1


def test_packed_sequences_hold_every_document(spark, tokenizer_path):
    texts = [None, "", "one two three", "same text", "same text", "word " * 150]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = tokenize_documents(docs, tokenizer_path, capacity=64)
    packed = pack_pieces(pieces, 64, ["doc_id", "piece"]).collect()
    whole = Tokenizer.from_file(tokenizer_path)
    joined = {r.sequence_id: r.token_ids for r in sequence_tokens(spark.createDataFrame(packed)).collect()}
    for doc, text in enumerate(texts):
        mine = sorted((r for r in packed if r.doc_id == doc), key=lambda r: r.piece)
        ids = b"".join(bytes(joined[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]) for r in mine)
        assert np.frombuffer(ids, dtype="<u4").tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
    assert all(len(ids) <= 4 * 64 for ids in joined.values())
    assert pack_pieces(pieces.limit(0), 64, ["doc_id", "piece"]).count() == 0


def test_packed_texts_carry_their_tokens(spark, tokenizer_path):
    texts = ["one two three", "word " * 150]
    packed = pack_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    (sequence,) = sequence_tokens(packed).collect()
    whole = Tokenizer.from_file(tokenizer_path)
    expected = [[*whole.encode(texts[r.doc_id], add_special_tokens=False).ids, 1] for r in packed.orderBy("offset").collect()]
    assert np.frombuffer(bytes(sequence.token_ids), dtype="<u4").tolist() == sum(expected, [])
