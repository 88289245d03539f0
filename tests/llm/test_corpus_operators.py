"""Operators on small tables that the tests build, against plain versions or exact round trips."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from adpulse.llm import main_text, packing, prefix_bpe, quality_rules, secret_scan, subwords, surrogates, token_files, tokens, top_scores, trees
from adpulse.llm.given_names import LISTS

#: Made-up texts: null, empty, only white space, odd spaces, other scripts, repeats and one long text.
TEXTS = [None, "", " \n\t ", "a", "Two  spaces\n\n  and a\ttab ", "日本語 テキスト 🙂🙂", "don't you're 'x", "same text", "same text", "word " * 3000 + "end", "<|endoftext|> is text"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 11, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, "repeated id"), (3, "repeated id")]
    # Columns that operators use themselves must not disturb them.
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"ids": F.lit("x"), "score": F.lit(1), "start": F.lit(2)})


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


def plain_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_texts_encode_as_the_library_does(library):
    encoder = tokens.text_encoder(tokens.read_tokenizer())
    rng = random.Random(2)
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices("ab  \n\t.,1é '", k=rng.randrange(40))) for _ in range(300)]
    ids, starts = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [plain_ids(library, t) for t in texts]


@pytest.mark.parametrize("known_bytes", [0, 300, 1 << 20])
def test_remembered_words_keep_their_ids(library, monkeypatch, known_bytes):
    monkeypatch.setattr(tokens, "KNOWN_BYTES", known_bytes)
    encoder = tokens.TextEncoder(tokens.read_tokenizer())
    for n in range(6):
        texts = [f"the word{n} and word{n + 1}, twice word{n}\n x{'y' * 40 * n}" for _ in range(3)] + ["", " the"]
        ids, starts = encoder.encode(pa.array(texts))
        expected = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == expected


def test_packed_sequences_hold_every_token_once(spark, docs, library):
    pieces = packing.pack_documents(docs, length=64).collect()
    found, filled = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(ids) == p.length
        found[p.doc_id].append((p.start, ids))
        filled[p.sequence_id].append((p.offset, p.length))
    want = Counter(i for r in docs.collect() for i in [*plain_ids(library, r.text), 0])
    assert Counter(i for f in found.values() for _, ids in f for i in ids) == want
    assert sum((ids for _, ids in sorted(found[(9 * 7) % 11])), []) == [*plain_ids(library, TEXTS[9]), 0]
    for parts in filled.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or ends[-1].bit_count() == 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.array([(i, j, k) for i in range(8) for j in range(8) for k in range(8)])
    keys = packing.hilbert_keys((grid + 0.5) / 8, 3)
    assert len(set(keys)) == len(grid)
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("bits", [1, 5, 8, 15, 16, 17, 31, 32])
def test_ids_survive_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1003 // 8) * bits and (token_files.unpack(packed, bits, 1003) == ids).all()


def test_token_files_return_every_document(docs, library, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path / "ids"))
    got = token_files.read_token_files(files, str(tmp_path / "ids")).collect()
    want = Counter((r.doc_id, tuple([*plain_ids(library, r.text), 2])) for r in docs.collect())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, dtype="<u4").tolist())) for r in got) == want
    ordered = sorted(got, key=lambda r: r.start)
    assert [r.start for r in ordered] == [0, *np.cumsum([r.n_tokens for r in ordered])[:-1]]
    keys = [-1 if r.doc_id is None else r.doc_id for r in ordered]
    assert keys == sorted(keys)
    empty = token_files.write_token_files(docs.limit(0), str(tmp_path / "none"))
    assert token_files.read_token_files(empty, str(tmp_path / "none")).count() == 0


def test_prefix_encoding_matches_merging_and_follows_edits(docs):
    encoder = prefix_bpe.prefix_encoder(prefix_bpe.read_ranks())
    plain = tiktoken.Encoding("plain", pat_str=prefix_bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    got = prefix_bpe.encode_and_decode(docs).collect()
    want = Counter((r.doc_id, tuple(plain.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in docs.collect())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, dtype="<u4").tolist()), bytes(r.decoded)) for r in got) == want
    rng = random.Random(4)
    for _ in range(60):
        text = prefix_bpe.EditableText(encoder, "".join(rng.choices("ab 'restvl\n1!é ", k=25)))
        for _ in range(5):
            a = rng.randint(0, len(text.text))
            text.replace(a, min(len(text.text), a + rng.randint(0, 4)), "".join(rng.choices("ab 'restvl\n1!é ", k=rng.randint(0, 5))))
            text.append(rng.choice(["e", "'", " x", "\n"]))
            assert text.ids() == plain.encode_ordinary(text.text)


def test_main_text_leaves_out_everything_around_the_article(spark):
    # A made-up page.
    page = """<html><head><title>t</title><style>p{}</style></head><body><header><p>The best site about everything</p></header>
    <nav><a>Home</a> <a>News</a></nav><div class="cookie-notice"><p>We use cookies to improve this site for all of you.</p></div>
    <article><h1>A headline</h1><p>First &amp; second &lt;b&gt;  paragraph
    with <a href="x">a link</a>.</p><script>var t="</p>";</script><p>Short.<div class="ad">Buy the very best product now</div><p>More</article>
    <section id="comments"><p>I think this is a very good article indeed.</p></section><form><label>Mail</label></form><footer>(c) us"""
    rows = [(1, "u", page), (1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>unclosed <b"), (None, "u", "just words")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "A headline\nFirst & second <b> paragraph with a link.\nShort.\nMore"
    assert Counter((r.page_id, r.text, r.n_chars) for r in got) == Counter([(1, text, len(text))] * 2 + [(2, "", 0), (3, "", 0), (4, "unclosed", 8), (None, "just words", 10)])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<head><title>t</title><meta charset=utf-8><body><p>No end of the head", "No end of the head"),
        ('<p>Before <svg class="icon" aria-label="a > b"/> after<p>More <svg><text>x</text></svg>text', "Before after\nMore text"),
        ("<article><p>Half is <math><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>\\frac12</annotation></math>, as we know", "Half is 1 2, as we know"),
    ],
)
def test_main_text_survives_open_heads_icons_and_formulas(page, text):
    assert main_text.main_texts([page]) == [text]


@pytest.mark.parametrize(
    "wrapper",
    ['form id="aspnetForm"', 'div class="has-sidebar"', 'article class="post comments-open"', 'div style="overflow:hidden"', 'div aria-hidden="false"', 'div class="sidebar"', 'div title="not hidden"'],
)
def test_main_text_survives_ordinary_wrappers(wrapper):
    # A made-up page.
    inside = "<nav><a>Home</a></nav><article><h2>A headline</h2><p>This is the text.</article><aside><article>Read this too</article></aside>"
    page = f'<body><{wrapper}>{inside}<div id="comments"><article>I like it</article></div></{wrapper.split()[0]}>'
    assert main_text.main_texts([page]) == ["A headline\nThis is the text."]


@pytest.mark.parametrize(
    "wrapper",
    ['div id="header"', 'ol class="commentlist"', 'div id="onetrust-banner-sdk"', 'div class="cookieConsent"', 'div id="google_ads_1"', 'div id="div-gpt-ad-42"', 'div class="siteFooter"'],
)
def test_common_wrappers_are_left_out_before_and_in_the_article(wrapper):
    # A made-up page.
    part = f"<{wrapper}><p>These are some words that nobody wants to read in an article at all.</p></{wrapper.split()[0]}>"
    page = f"<body>{part}<article><h2>A headline</h2><p>This is the text.</p>{part}<p>More of the text.</p></article>{part}"
    assert main_text.main_texts([page]) == ["A headline\nThis is the text.\nMore of the text."]


def test_forms_and_hidden_parts_are_no_main_text():
    # Made-up pages.
    text = "A page-wide form may hold nothing but plain parts with running text."
    assert main_text.main_texts([f"<form><div><p>{text}</p></div><aside>Read this too</aside></form>"]) == [text]
    parts = '<form><label>Your name</label></form><div hidden>Not seen</div><p style="color:red; display: none">Not seen</p><div class="cookie-box">We use cookies</div>'
    assert main_text.main_texts([f"<h1>Write to us</h1><p>We answer every letter.</p>{parts}"]) == ["Write to us\nWe answer every letter."]


def test_top_scores_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    vectors = {i: rng.normal(size=6).round(1).tolist() for i in range(90)} | {i: [0.5] * 6 for i in range(90, 140)}
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (None, [1.0] * 6), (7, vectors[7])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("v", F.lit(0))
    got = sorted(map(tuple, top_scores.top_inner_products(table, F.col("vec_id") % 20 == 0, k=5).collect()))
    scaled = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    want = []
    for q in range(0, 140, 20):
        best = sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == want
    few = table.where("vec_id IN (0, 1, 2)")
    assert top_scores.top_inner_products(few, F.col("vec_id") == 0, k=5).count() == 2
    assert top_scores.top_inner_products(table.limit(0), F.col("vec_id") == 0).count() == 0


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, lines = Counter(windows), text.split("\n")
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    again = sum(bool(re.search("[^\x20\x09-\x0d]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), again, len(repeated)


def test_quality_counts_match_plain_ones():
    rng = random.Random(8)
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(["a ", "b ", "é\n", "#|", "\n", "a b c "], k=60)) for _ in range(80)]
    counts, rows = quality_rules.document_counts(pa.array(texts))
    assert list(zip(*(counts[c].tolist() for c in quality_rules.COUNTS))) == [plain_counts(t) for t in texts]
    assert np.isfinite(rows).all()


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(1)
    rows = rng.uniform(size=(600, 3))
    labels = ((rows[:, 0] < 0.5) ^ (rng.uniform(size=600) < 0.1)).astype(float)
    model = trees.fit(rows, labels, [-1, 0, 0])
    assert ((model.log_odds(rows) > 0) == labels).mean() > 0.85
    line = np.tile(rows[:20, None, :], (1, 50, 1))
    line[:, :, 0] = np.linspace(0, 1, 50)
    assert (np.diff(model.log_odds(line.reshape(-1, 3)).reshape(20, 50), axis=1) <= 1e-9).all()
    assert trees.fit(rows, np.ones(600), [0, 0, 0]).log_odds(rows[:2]).min() > 0


def test_classifier_recognises_held_out_documents(spark, sf001):
    got = subwords.quality_scores(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in got)
    assert sum(r.predicted == r.quality for r in got) / len(got) > 0.95


def test_features_do_not_depend_on_neighbours(spark, docs):
    texts = [t or "" for t in TEXTS]
    found, starts = subwords.features(texts)
    for i, t in enumerate(texts):
        alone, _ = subwords.features([t])
        assert all((f[s[i] : s[i + 1]].tolist() == a.tolist()) for f, s, a in zip(found, starts, alone))
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    model = subwords.train_quality(docs, no_labels)
    assert {r.score for r in subwords.score_documents(docs, model).collect()} == {0.5}


def test_secrets_match_plain_search(spark):
    # Made-up credentials.
    texts = ['é PASSWORD = "hunter2hunter2" token:short', "AKIA" + "A1" * 8 + " AKIAX", "f" * 40 + " beef " + "0" * 31, "api-key api_key='abcd1234' ghp_" + "Z" * 36, None, "", "paſſword=abcdefghij"]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: [(2, "assign", 28)], 1: [(0, "access", 20)], 2: [(0, "hex", 40)], 3: [(8, "assign", 25), (27, "github", 67)], 4: [], 5: [], 6: []}
    assert secret_scan.trigram_query("(abc|xyz)+d?") == ("and", [("and", [("and", [("or", [("and", [b"abc"]), ("and", [b"xyz"])])])])])
    assert secret_scan.holds_everywhere(secret_scan.trigram_query("[0-9a-f]+"))


def test_logins_in_addresses_may_be_long_or_lack_a_user(spark):
    # Made-up credentials.
    texts = ["redis://:pass-word@host", f"https://{'u' * 90}:{'Zz-' * 100}@host/x", "http://host:80/a@b"]
    got = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in got} == {0: [(0, "url_login", 19)], 1: [(0, "url_login", 400)], 2: []}


def test_surrogates_keep_form_and_identity(spark):
    # Made-up people, numbers and addresses.
    texts = ["Mrs. Schmidt, anna.schmidt@firm-x.de, (743) 555-3824", "Anna Schmidt ANNA.SCHMIDT@firm-x.de 743-555-3824", "4111 1111 1111 1111 and 10.0.0.1", "plain 3.14 text", None, "Господин Иванов"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, hits int")
    new = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert new[3] == texts[3] and new[4] is None
    assert not re.search("schmidt|555|1111|10[.]0[.]0[.]1|Иванов", " ".join(t or "" for t in new.values()), re.IGNORECASE)
    first, second = re.match(r"Mrs\. (\w+), (\S+), (.*)", new[0]), re.match(r"\w+ (\w+) (\S+) (\S+)", new[1])
    assert first[1] == second[1] and first[2].lower() == second[2].lower()
    assert re.sub(r"\D", "", first[3]) == re.sub(r"\D", "", second[3]) and re.fullmatch(r"\(\d{3}\) \d{3}-\d{4}", first[3])
    card = [int(c) for c in new[2][:19] if c != " "]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(card)) % 10 == 0


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]


def test_surrogates_cover_phone_mail_and_address_forms(spark):
    # Made-up numbers and addresses.
    phones = """06 12 34 56 78|+33 6 12 34 56 78|0612345678|06.12.34.56.78|612 345 678|612345678|91 234 56 78|+34 612 345 678|030 12345678|030/1234567|0171-1234567|(030) 123456|+49 (0)30 1234567
        |0049 30 1234567|1-555-123-4567|5551234567|555.123.4567|+1 (555) 123-4567|020 7946 0958""".split("|")
    phones = [p.strip() for p in phones]
    others = ["info@müller.de", "jürgen.müller@firma.de", "李雷@例子.com", "2001:db8::8a2e:370:7334", "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80::1"]
    plain = ["In 2019, 12 of 3.141592653 and 1700000000 at 12:30:45", "std::vector, Face::add, 2024-01-15", "1,234,567.89 or 10 000"]
    new = replaced(spark, [f"Call: {x}, now" for x in phones + others] + plain)
    for old, text in zip(phones, new):
        assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"Call: {old}, now")
        assert re.sub(r"\D", "", old)[-6:] not in re.sub(r"\D", "", text)
    assert len({re.sub(r"\D", "", t)[-9:] for t in new[:4]}) == 1
    for old, text in zip(others, new[len(phones) :]):
        assert old not in text and len(text) == len(f"Call: {old}, now")
        assert not re.search("müller|jürgen|jür|李|例|db8|8a2e|fe80", text)
    assert new[-3:] == plain


def test_surrogates_cover_titles_initials_and_further_mentions(spark):
    # Made-up people.
    texts = ["Dr. Miller", "Jennifer Miller", "Mr. J. Smith", "Schmidt called. Mrs Schmidt's son met Schmidt, not Schmidtke.", "Herr Prof. Dr. von Braun", "Élodie de La Tour and John F. Kennedy", "Hans-Peter Müller-Lang, Müller-Lang"]
    new = replaced(spark, texts)
    assert not re.search(r"Miller|Jennifer|Smith|Schmidt\b|Braun|Élodie|Tour|John|Kennedy|Peter|Müller|Lang", " ".join(new))
    assert new[0].split()[1] == new[1].split()[1] and re.fullmatch(r"Mr\. [A-Z]\. \w+", new[2])
    name = new[3].split()[0]
    assert new[3] == f"{name} called. Mrs {name}'s son met {name}, not Schmidtke."
    assert new[4].startswith("Herr Prof. Dr. von ") and len(set(new[6].replace(",", "").split()[1:])) == 1


def test_surrogates_leave_places_sentences_and_plain_numbers_alone(spark):
    texts = [
        "San Diego County is large. The County has parks.", "Austin Texas is hot. Texas is big.", "I Miss You. You know that You do.", "San Diego Padres",
        "ISBN 978-3-16-148410-0, ISBN 9783161484100, ISBN: 3161484100", "At 1700000000123 ms", "7800000000 people and 612345678 birds", "Pi is 3.14159265358979",
    ]
    assert replaced(spark, texts) == texts


def test_surrogates_survive_endless_repeats(spark):
    # Junk as it occurs in crawled pages, and made-up names.
    texts = ["John " * 100_000, "Mr A" + "b" * 100_000, "a@b" + ".c" * 100_000, "Mr " * 100_000, "J." * 100_000, "Mr " + "de " * 100_000 + "X", "Call John Smith"]
    new = replaced(spark, texts)
    assert [len(t.split()) for t in new] == [len(t.split()) for t in texts]
    assert "John" not in new[0] and "bbb" not in new[1] and new[2] != texts[2] and new[-1].startswith("Call ") and "Smith" not in new[-1]


def test_numbers_keep_their_network_and_valid_codes(spark):
    # Made-up numbers.
    cards, phones = [f"4{i:03d} 1111 2222 3333" for i in range(40)], [f"(2{i:02d}) 555-3824" for i in range(40)]
    new = replaced(spark, cards + phones)
    assert all(t[0] == "4" and t != old for t, old in zip(new, cards))
    assert all(t[1] in "23456789" and t[6] in "23456789" for t in new[40:]) and len(set(new)) == 80


def test_the_key_comes_from_the_session_or_is_new(spark):
    assert surrogates.secret_key(spark) != surrogates.secret_key(spark)
    spark.conf.set("spark.adpulse.surrogates.key", "made up")
    try:
        assert surrogates.secret_key(spark) == "made up"
    finally:
        spark.conf.unset("spark.adpulse.surrogates.key")


def test_given_names_keep_gender_and_script(spark):
    # Made-up people.
    people = {"John": "latin male", "Carmen": "latin female", "Jean-Pierre": "latin male", "Сергей": "cyrillic male", "Ελένη": "greek female"}
    new = replaced(spark, [f"{name} Miller" for name in people] + ["Mr JOHN MILLER"])
    for (old, names), text in zip(people.items(), new):
        name = text.split()[0]
        assert name != old and name.istitle() and name.lower() in LISTS[names]
    assert new[-1] == f"Mr {new[0].upper()}"


def test_given_names_never_collide(spark):
    # All listed names are in use: replacements must differ from them and from each other.
    names = LISTS["greek male"]
    got = surrogates.unit_replacements(spark.createDataFrame([("given", n) for n in names], "kind string, plain string"), "key").collect()
    assert len({r.new for r in got} - set(names)) == len(names)


def test_replacements_never_collide(spark):
    # Two-letter names allow few replacements: all must differ from each other and from the real ones.
    units = spark.createDataFrame([("mailbox", a + b) for a in "bcdfghjklm" for b in "aeiou"], "kind string, plain string")
    got = surrogates.unit_replacements(units, "key").collect()
    assert len({r.new for r in got}) == len(got) == 50
    assert not {r.new for r in got} & {r.plain for r in got}


def test_pipeline_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-2]:
        docs = stage(spark, docs, odd)
        assert docs.columns == columns
    assert 0 < docs.count() < 1000
