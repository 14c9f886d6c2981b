"""Each corpus operator against a plain Python version, on small rows with odd cases."""

from __future__ import annotations

import random
import re
import zlib

import ahocorasick
import numpy as np
import pytest
from tokenizers import Tokenizer

from starling.llm import pii
from starling.llm.decontaminate import find_benchmark_text
from starling.llm.html_text import (
    _matches,
    align,
    extract_text,
    main_text,
    nodes,
    read_blocks,
    read_regions,
    text_slots,
)
from starling.llm.jaccard import near_duplicates
from starling.llm.language import identify_language, language_profiles
from starling.llm.packing import Encoder, complete, pack
from starling.llm.passages import remove_repeated_passages
from starling.llm.quality import judge_quality
from starling.llm.queries import tokenizer_file
from starling.llm.rolling import smallest
from starling.llm.substrings import remove_repeated_substrings
from starling.llm.suffixes import common_prefixes, joined, suffix_array
from starling.llm.toxicity import score_toxicity, train

WORD = re.compile(r"[^ \t-\r]+")
SCHEMA = ("doc_id bigint, text string, n_words string, content string, token string, "
          "start string, lang string, score string")


def table(spark, rows):
    """Documents with columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "x", "x", "x", "x", None, "x") for i, t in rows], SCHEMA)


def prose(seed, n, words=400):
    """Random words; made up for the test."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(words)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, periodic and empty texts; made up for the test."""
    rng = random.Random(7)
    base = prose(1, 300)
    out = [None, "", " \n\t ", "one", "one", "a b c", "é" * 150, " ".join(base), " ".join(base)]
    for k in range(12):
        near = list(base)
        for _ in range(k):
            near[rng.randrange(len(near))] = f"edit{k}"
        out.append(" ".join(near))
    passage = prose(2, 70)
    out += ["\n".join([" ".join(prose(10 + k, 80)), " ".join(passage), " ".join(prose(40 + k, 60))])
            for k in range(8)]
    out += ["la " * 400, "la la " * 90, " ".join(prose(3, 3000)), "x" * 120 + " " + "x" * 130]
    return list(enumerate(out))


def test_passages(spark, texts):
    seen, expected = set(), {}
    for i, text in texts:
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {j for k, w in enumerate(windows) if w in seen for j in range(k, k + 50)}
        seen.update(windows)
        expected[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words),
                       len(gone))
    found = remove_repeated_passages(table(spark, texts))
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found.collect()} == expected
    assert remove_repeated_passages(table(spark, [])).count() == 0


@pytest.mark.parametrize("crowd", [3, 20_000])
def test_substrings(spark, texts, monkeypatch, crowd):
    monkeypatch.setattr("starling.llm.substrings.CROWD", crowd)
    seen, expected = set(), {}
    for i, text in texts:
        raw, gone = (text or "").encode(), set()
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(raw[k:k + 100])
        expected[i] = bytes(b for k, b in enumerate(raw) if k not in gone), len(raw), len(gone)
    found = remove_repeated_substrings(table(spark, texts)).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed) for r in found} == expected


def test_smallest_keys_of_long_texts(monkeypatch):
    """More keys than places have numbers."""
    monkeypatch.setattr("starling.llm.rolling.PLACE_BITS", 6)
    keys = np.random.default_rng(2).integers(0, 40, 1000).astype(np.uint64) << np.uint64(6)
    for width in (1, 7, 64):
        expected = [k + int(np.argmin(keys[k:k + width])) for k in range(len(keys) - width + 1)]
        assert smallest(keys, width).tolist() == expected


def test_suffix_array():
    rng = random.Random(5)
    for _ in range(100):
        letters = b"abcdefgh"[:rng.choice([1, 2, 8])]
        text = joined([bytes(rng.choices(letters, k=rng.randint(1, 30)))
                       for _ in range(rng.randint(1, 9))])
        symbols = text.tolist()
        order = sorted(range(len(symbols)), key=lambda k: symbols[k:])
        assert suffix_array(text).tolist() == order
        shared = common_prefixes(text, suffix_array(text))
        for a, b in zip(order, order[1:], strict=False):
            n = 0
            while symbols[a + n] == symbols[b + n]:
                n += 1
            assert shared[b] == n


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates(spark, texts, width, percent):
    sets = {}
    for i, text in texts:
        words = WORD.findall((text or "").lower())
        sets[i] = ({tuple(words[k:k + width]) for k in range(len(words) - width + 1)}
                   or ({tuple(words)} if words else set()))
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates(table(spark, texts), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), group[i]) for i in sets}
    nameless = near_duplicates(table(spark, [(None, "a b c d e f"), (4, "a b c d e f")])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in nameless) == [
        ("4", "4"), ("None", "None")]


def test_packing_keeps_every_token(spark, texts):
    pieces = pack(table(spark, texts), tokenizer_file()).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for i, text in texts:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        whole = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert sum(p.length for p in own) == len(whole)
        assert [p.ids_crc32 for p in own] == [
            zlib.crc32(np.array(whole[p.start:p.start + p.length], "<u4").tobytes()) for p in own]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert all(p.length == 1024 for p in own[1:])
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.05 * sum(p.length for p in pieces) / 1024 + 1


def test_encoder_keeps_blanks():
    encoder = Encoder(tokenizer_file(), kept_chunks=5)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    odd = ["hello <|endoftext|> world", "a <|endoftext|><|endoftext|>b  <|endoftext|> ",
           "word\n", "word\n next", "two  words", "", " ", "a  b", "a \n b\n c ", "x  y z", "\x1c a", "it's 12 ok", "tab\t c  \t d"]
    plain = [tokenizer.encode(t, add_special_tokens=False).ids for t in odd]
    for texts in (odd, odd[::-1], *([t] for t in odd)):
        found = [list(memoryview(b).cast("I")) for b in encoder.encode(texts)]
        assert found == [plain[odd.index(t)] for t in texts]


def test_completion_wastes_least():
    rng = random.Random(8)
    for _ in range(200):
        counts = {rng.randrange(1, 40): rng.randrange(1, 4) for _ in range(rng.randrange(6))}
        space = rng.randrange(60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        found = complete(space, counts)
        assert all(found.count(x) <= counts[x] for x in found)
        assert sum(found) == max(s for s in sums if s <= space)


def test_personal_data():
    """The mail addresses, numbers and keys are made up."""
    text = ("mail a.b@x.example.com, c@d ip 10.0.0.255 or 10.0.0.256 card 4111 1111 1111 1111 "
            "not 4111 1111 1111 1112 call +1 (555) 010-9999 password=abc12345XYZ")
    spans = pii.find_spans(text, pii._automaton())
    assert [(pii.KINDS[s.kind], text[s.start:s.end]) for s in spans] == [
        ("email", "a.b@x.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("account", "abc12345XYZ")]
    assert "[EMAIL]" in pii.mask(text, spans) and "4111 1111 1111 1111" not in pii.mask(text, spans)


@pytest.mark.parametrize(("text", "values"), [
    ("IBAN: DE89 3704 0044 0532 0130 00 and more", ["DE89 3704 0044 0532 0130 00"]),
    ("IBAN DE89370400440532013000.", ["DE89370400440532013000"]),
    ("Iban (EUR): gb82-west-1234-5698-7654-32", ["gb82-west-1234-5698-7654-32"]),
    ("IBAN: NO93 8601 1117 947 2024", ["NO93 8601 1117 947"]),
    ("IBAN: DE88 3704 0044 0532 0130 00", []), ("iban: DE89 3704 0044", []),
    ("iban: something", []), ("token: authentication", []), ("secret: the-answer", []),
    ("token = 'a1b2c3d4e5'", ["a1b2c3d4e5"]), ('{"api_key": "Zk-93_x.Qq=="}', ["Zk-93_x.Qq=="]),
    ("password: pa$$w0rd!x, then", ["pa$$w0rd!x"]), ("passwd='two plain words'", ["two plain words"]),
    ("password: sunflower", ["sunflower"]),
])
def test_account_values(text, values):
    """Account numbers are published examples; the credentials are made up for the test."""
    spans = pii.find_spans(text, pii._automaton())
    assert [text[s.start:s.end] for s in spans if pii.KINDS[s.kind] == "account"] == values
    assert not any(value in pii.mask(text, spans) for value in values)


def test_personal_data_equals_patterns():
    """Random text of the characters that matter, against the patterns on the whole text."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    valid = {"email": lambda m: True, "ip": lambda m: all(int(p) < 256 for p in m.split(".")),
             "card": lambda m: 12 <= len(d := re.sub(r"\D", "", m)) <= 19 and pii.passes_luhn(d),
             "phone": lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15}
    rng, automaton = random.Random(3), pii._automaton()
    assert isinstance(automaton, ahocorasick.Automaton)
    for _ in range(3000):
        text = "".join(rng.choices("0123456789.. --+()a@@x.\n", k=rng.randint(5, 60)))
        expected = sorted((m.start(), kind, m.end()) for kind, p in patterns.items()
                          for m in re.finditer(p, text) if valid[kind](m[0]))
        assert sorted((s.start, pii.KINDS[s.kind], s.end)
                      for s in pii.find_spans(text, automaton) if s.kind < 4) == expected, text


def test_masking_keeps_rows(spark):
    docs = spark.createDataFrame([(1, "a@b.example", 11, "k"), (2, None, None, None)],
                                 "doc_id int, text string, n_chars int, spans string")
    assert [tuple(r) for r in pii.mask_pii(docs).orderBy("doc_id").collect()] == [
        (1, "[EMAIL]", 7, "k"), (2, None, None, None)]


def test_benchmark_text(spark):
    items = spark.createDataFrame(
        [("q1", " ".join(prose(50, 14))), ("q2", "Short ITEM"), ("q3", None), ("q4", "!"),
         ("q2", "Short ITEM")], "item_id string, text string")
    hit = "É, " + " ".join(prose(50, 14)[2:13]).upper() + "! short-item"
    docs = table(spark, [(1, hit), (2, None), (3, "short. items"), (4, "nothing here")])
    for block in (20_000_000, 5):
        found = {r.doc_id: r for r in find_benchmark_text(docs, items, block_chars=block).collect()}
        assert found[1]["items"] == ["q1", "q2"] and found[1].n_words == 14
        assert [(r.start, r.end) for r in found[1].runs] in ([(1, 14)], [(1, 12), (12, 14)])
        assert hit[found[1].spans[0].start:].startswith(prose(50, 14)[2].upper())
        assert not found[2].runs and not found[3].runs and not found[4].runs


def test_quality(spark, texts):
    good = "The cat sat on the mat of a house."
    common = "the of and the to a in is the that".split()
    varied = " ".join(f"{w} {common[k // 4 % 10]}" if k % 4 == 0 else w for k, w in enumerate(
        "".join(random.Random(k).choices("aeioulnrst", k=6)) for k in range(150)))
    shout = " ".join(w.upper() + "!!" for w in varied.split())
    found = {r.doc_id: r for r in judge_quality(table(
        spark, [*texts, (100, varied), (101, shout), (102, good)])).collect()}
    assert found[100].kept and not found[101].kept and found[102].base_failed
    for i, text in texts:
        words = WORD.findall(text or "")
        triples = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {j for k, t in enumerate(triples) if triples.count(t) > 1 for j in range(k, k + 3)
                 } if len(triples) < 1000 else None
        assert found[i].n_words == len(words)
        assert again is None or found[i].n_repeat_words == len(again)


def test_quality_of_other_languages(spark):
    """Invented words with each language's own common ones; a salad lacks those."""
    def text(seed, letters, common):
        rng = random.Random(seed)
        words = ["".join(rng.choices(letters, k=7)) for _ in range(150)]
        return " ".join(f"{w} {rng.choice(common)}" if common and k % 2 else w
                        for k, w in enumerate(words))

    russian, polish = "абвгдеклмнопрст", "aeiouyłżźśćrzwkm"
    rows = [(k, text(k, russian, ["и", "в", "не", "на"]), "ru") for k in range(80)]
    rows += [(100, text(100, russian, []), "ru"), (101, text(101, polish, ["i", "w", "nie"]), "pl")]
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(
        rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[k].kept for k in range(80))
    assert not found[100].kept and found[100].word_distance > 0.27
    assert found[101].kept and found[101].word_distance is None


def test_toxicity_on_unseen_texts(spark):
    """Harmless nonsense words stand in for insults."""
    rows = [(k, " ".join(prose(k, 60) + (["blorgface"] if k % 3 == 0 else []))) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(200)],
                                   "doc_id long, toxic int")
    docs = table(spark, rows)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, train(docs, labels)).collect()}
    assert all((scores[k] >= 0.3) == (k % 3 == 0) for k in range(200, 300))
    none = score_toxicity(table(spark, [(1, None), (2, "")]), train(docs, labels.limit(0))).collect()
    assert all(0 <= r.score <= 1 for r in none) and len(none) == 2


def test_language(spark):
    known = {"en": "the cat and the dog went with that thing", "es": "el perro y la casa que los niños"}
    docs = spark.createDataFrame([(k, t, lang) for k, (lang, t) in enumerate(known.items())],
                                 "doc_id long, text string, lang string")
    asked = table(spark, [(1, "that dog and the thing"), (2, "la casa y los perros"), (3, None),
                          (4, "123 !"), (5, "")])
    found = {r.doc_id: r.lang_pred for r in identify_language(asked, language_profiles(docs)).collect()}
    assert found == {1: "en", 2: "es", 3: "und", 4: "und", 5: "und"}


def test_page_text(spark):
    page = ("<html><head><title>t</title><script>var a='<p>';</script></head><body><header>Site"
            "</header><nav><a href=/>Home</a></nav><article><h1>Title &amp; more</h1><p><b>First\n"
            " line<p>Second</p><div class='comments'><p>me too</p></div></article>"
            "<aside>ad</aside><footer>&copy; x</footer></body></html>")
    plain = ("<body><div id='menu'><p>Menu</p></div><div class='content'><p>Long text of this page"
             "</p><p>and more</p></div></body>")
    pages = spark.createDataFrame(
        [(1, "http://a.example/1", page), (2, "http://b.example/2", plain), (3, None, None),
         (4, "http://a.example/4", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {
        1: "Title & more\nFirst line\nSecond", 2: "Long text of this page\nand more", 3: "", 4: ""}


def test_page_text_after_open_head(spark):
    pages = spark.createDataFrame([
        (1, "http://a.example/1", "<head><title>t</title><meta charset=utf-8><body><p>No end tag"),
        (2, "http://b.example/2", "<head><title>t</title><style>p{}</style><p>No body tag</p>"),
        (3, "http://c.example/3", "<body><p>Before<svg/></p><p>after <math class='a>b' /> it</p>"),
        (4, "http://d.example/4", "<body><p>Icon <svg><path d='M0'/><text>x</text></svg>gone</p>"),
    ], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {
        1: "No end tag", 2: "No body tag", 3: "Before\nafter it", 4: "Icon gone"}


def test_page_text_inside_labelled_wrappers(spark):
    """Layout words on a wrapper of the article do not hide it; those on small parts do."""
    rest = "<div class='share'><p>Send</p></div>"
    pages = spark.createDataFrame([
        (1, "http://a.example/1", f"<body class='has-sidebar'><article><p>One, a text</p>{rest}</article>"),
        (2, "http://b.example/2", "<body><div class='elementor-widget'><p>Two, a text</p></div>"
                                  f"{rest}</body>"),
        (3, "http://c.example/3", "<body><div class='x-widget'><main><p>Three</p></main></div>"
                                  "<div><p>A notice longer than the article</p></div></body>"),
        (4, "http://d.example/4", "<body><form id='f'><nav><a href=/>A long list of links</a></nav>"
                                  "<div><p>Four</p></div></form></body>"),
    ], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {
        1: "One, a text", 2: "Two, a text", 3: "Three", 4: "Four"}


def test_page_text_follows_the_wrapper(spark):
    """Pages without an article element: what varies over the host is text, the rest is not."""
    def page(k, extra=""):
        return (f"<body><div id=top><p>Welcome to the site</p></div><div class=content><h1>Title {k}"
                f"</h1><div class=text><p>First part of page {k}</p></div>{extra}<div class=more>"
                f"<p>Second part {k}</p></div></div><div id=legal><p>All rights kept</p></div></body>")

    extra = "<div class=box><p>Only here</p></div><div class=text><p>Once more</p></div>"
    pages = [page(1), page(2), page(3, extra), page(4), page(4)]
    split = "<body><div class=a><p>One half</p></div><div class=b><p>Other half</p></div></body>"
    legal = "<body><div id=legal><p>All rights kept</p></div></body>"
    rows = [(k, "http://a.example/", x) for k, x in enumerate([*pages, legal])]
    rows += [(k, "http://b.example/", split) for k in (10, 11)]
    found = {r.page_id: r.text.split("\n\n") for r in extract_text(spark.createDataFrame(
        rows, "page_id long, url string, html string"), between="\n\n").collect()}
    for k, n in enumerate([1, 2, 3, 4, 4]):
        more = ["Only here", "Once more"] if k == 2 else []
        assert found[k] == [f"Title {n}", f"First part of page {n}", *more, f"Second part {n}"]
    assert found[5] == [""]
    assert found[10] == found[11] == ["One half", "Other half"]


@pytest.mark.parametrize("opening", ['<div class="a" ' + 'data-x="1" ' * 1000, "<p title='" + "x=" * 5000])
def test_tags_without_end(opening):
    found = read_blocks(f"<body><p>before</p>{opening}<p>after</p></body>")
    assert [text for _, _, text, _ in found] == ["before", "after"]


def test_page_with_many_regions():
    page = "<body><article>" + "<div class=a>one</div><div class=b>two</div>" * 50_000
    other = page[:900_000].replace("one", "three").replace("two", "four")
    slots = text_slots(align(nodes(read_regions(page)), nodes(read_regions(other))))
    assert main_text(page, slots).split("\n") == ["one", "two"] * 50_000


def test_matches_are_in_order():
    a, b = list("abcabcxbb"), list("bcxabcb")
    spans = _matches(a, b)
    assert all(a[i:j] == b[k:m] for kind, i, j, k, m in spans if kind == "equal")
    assert [x for _, i, j, _, _ in spans for x in a[i:j]] == a
    assert [x for _, _, _, k, m in spans for x in b[k:m]] == b
    assert _matches([], b)[0] == ("different", 0, 0, 0, len(b))
