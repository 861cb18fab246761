"""Text operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import zstandard

from reviewlens.llm import (
    byte_bpe,
    decontamination,
    html_text,
    jaccard_join,
    language_id,
    lattice_lm,
    quality_rules,
    token_attribution,
    toxicity,
    warc_archive,
)

ODD_TEXTS = [None, "", " \n\t ", "a", "!!! ###", "Same text again and again", "Same text again and again", "é日本😀 " * 50, "x" * 20_000]
DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, hash string, score string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts under columns whose names the operators also use; the last row repeats the one before."""
    rows = [(i, text, "en", None, 0, "w", "h", "s") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], DOC_SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)


@pytest.fixture(scope="module")
def standard():
    ranks = byte_bpe.read_ranks(byte_bpe.rank_file())
    return tiktoken.Encoding("same", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def merges():
    return byte_bpe.Merges(byte_bpe.read_ranks(byte_bpe.rank_file()))


def test_encoding_equals_the_reference_library(merges, standard):
    pick = random.Random(1)
    parts = ["a", "b", "the", "in", "ing", " ", "  ", "\n", "é", "日本", "😀", "1", "'s", "!", "aa", "\x00", " "]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 80))) for _ in range(3000)]
    texts += ["a" * 30_000, "ab" * 9_000, " " * 5_000, "".join(pick.choice("abcde") for _ in range(4_000))]
    for text, ids in zip(texts, byte_bpe.Encoder(merges).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == standard.encode_ordinary(text)


def test_token_digests_round_trip(odd_docs, no_docs, standard):
    found = byte_bpe.token_digests(odd_docs, byte_bpe.rank_file()).collect()
    assert len(found) == len(ODD_TEXTS) + 1
    for row in found:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.n_tokens == len(standard.encode_ordinary(text))
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_bpe.token_digests(no_docs, byte_bpe.rank_file()).count() == 0


def test_section_counts_add_up(spark, odd_docs, standard):
    found = token_attribution.section_tokens(odd_docs.dropDuplicates(["doc_id"]), byte_bpe.rank_file()).collect()
    for doc_id, text in enumerate(ODD_TEXTS):
        rows = [row for row in found if row.doc_id == doc_id]
        assert sum(row.n_tokens for row in rows) == len(standard.encode_ordinary(text or ""))
        assert max(row.end_char for row in rows) == len(text or "")


def test_crossing_token_goes_to_the_larger_share():
    assert token_attribution.attribute(np.array([2, 6, 8]), np.array([3, 8])).tolist() == [1, 2]
    assert token_attribution.attribute(np.array([4]), np.array([2, 4])).tolist() == [1, 0]
    assert token_attribution.attribute(np.array([9]), np.array([1, 7, 9])).tolist() == [0, 1, 0]


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    words = {"en": "the house and the river with this water".split(), "de": "das haus und der fluss mit diesem wasser".split()}
    pick = random.Random(2)
    text = {lang: [" ".join(pick.choices(w, k=12)) for _ in range(60)] for lang, w in words.items()}
    training = [(t, lang) for lang, texts in text.items() for t in texts[:40]] + [(None, "en"), ("???", None)]
    model = language_id.fit(spark.createDataFrame(training, "text string, lang string"))
    assert all(model.identify(t)[0] == lang for lang, texts in text.items() for t in texts[40:])
    found = {row.doc_id: row for row in language_id.identify(odd_docs, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 4)] == ["und"] * 4
    assert all(0 <= row.score <= 1 for row in found.values())
    assert language_id.identify(odd_docs, language_id.fit(no_docs)).where("lang_pred != 'und'").count() == 0


def test_code_length_follows_the_context_tree():
    strings, counts = np.unique(np.concatenate([language_id._strings(language_id._bytes("abab"), k) for k in range(5)]), return_counts=True)
    model = language_id.build_model(["x"], strings, np.zeros(len(strings), int), counts)
    # One byte: its context (padding) was seen once, followed by "a", at every order above 0.
    assert model.code_lengths("a")[0] == pytest.approx(1.0)
    assert model.code_lengths("abab")[0] < model.code_lengths("aabb")[0] < model.code_lengths("zzzz")[0]


def brute_force_groups(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {key: key for key in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if value == high else value for key, value in group.items()}
    return group


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    pick = random.Random(3)
    texts = dict(enumerate(ODD_TEXTS))
    for base in range(8):
        words = [f"w{pick.randint(0, 500)}" for _ in range(pick.choice((5, 9, 40, 160)))]
        for copy in range(30):
            changed = [f"c{pick.randint(0, 9)}" if pick.random() < copy / 700 else word for word in words]
            texts[100 + base * 30 + copy] = " ".join(changed)
    for step in range(60):  # a chain: every text is like the next ones, not like the first
        texts[1000 + step] = " ".join(f"s{i}" for i in range(2 * step, 2 * step + 80))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in jaccard_join.similar_groups(docs).collect()}
    assert found == brute_force_groups(texts, jaccard_join.PERCENT)
    assert jaccard_join.similar_groups(odd_docs).count() == len(ODD_TEXTS) + 1
    assert jaccard_join.similar_groups(no_docs).count() == 0


def test_near_copies_meet_in_few_places(spark, monkeypatch):
    verify, met = jaccard_join._verify, []
    monkeypatch.setattr(jaccard_join, "_verify", lambda docs, meetings, *rest: met.append(meetings.count()) or verify(docs, meetings, *rest))
    pick = random.Random(7)
    texts = []
    for i in range(400):
        words = [f"w{n}" for n in range(200)]
        for place in pick.sample(range(200), 2):
            words[place] = f"c{i}"
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert jaccard_join.similar_groups(docs).where("component_id = 0").count() == len(texts)
    assert met[0] < 2 * len(texts)


def test_sets_unlike_their_leader_meet_all_others(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 8)
    texts = [(i, " ".join(f"s{n}" for n in range(2 * i, 2 * i + 80))) for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    sets = [(jaccard_join._set_id(jaccard_join.shingle_set(text)), i, 77) for i, text in texts]
    leader = min(sets)[0]
    meetings = spark.createDataFrame([(s, leader) for s, _, _ in sets if s != leader], "set_id long, leader long")
    firsts = spark.createDataFrame(sets, "set_id long, first_doc long, size long")
    links = {frozenset((row.a, row.b)) for row in jaccard_join._verify(docs, meetings, firsts, 4, 85).collect()}
    reached, before = {leader}, set()
    while reached != before:
        before, reached = reached, reached.union(*(link for link in links if link & reached))
    assert reached == {s for s, _, _ in sets}


def test_texts_that_meet_move_twice_at_most(spark, monkeypatch, capsys):
    written, links = jaccard_join.written, []
    monkeypatch.setattr(jaccard_join, "written", lambda rows, purpose: (purpose == "set-links" and links.append(rows)) or written(rows, purpose))
    text = " ".join(f"w{n}" for n in range(100))
    docs = spark.createDataFrame([(1, text), (2, text + " end"), (3, "start " + text)], "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        assert jaccard_join.similar_groups(docs).where("component_id = 1").count() == 3
        capsys.readouterr()
        links[0].explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved
    assert sum("text#" in columns or "shingles#" in columns for columns in moved) <= 2


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/", "<p>x</p>"), (2, None, None), (3, "u", ""), (4, "u\r\nv", "<p>x</p>"), (5, "u", "é" * 70_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc_archive.write_archives(df, f"{scratch}/warc")
    found = {row.page_id: row for row in warc_archive.read_archives(spark, f"{scratch}/warc").collect()}
    assert {i: (row.record_type, row.refers_to) for i, row in found.items()} == {
        1: ("revisit", 4),
        2: ("revisit", 3),
        3: ("response", None),
        4: ("response", None),
        5: ("response", None),
    }
    assert all(found[i].payload_bytes == len((html or "").encode()) for i, _, html in pages)
    assert bytes(found[5].payload) == pages[4][2].encode()


def test_damaged_archives_are_refused():
    record = warc_archive.build_record(1, "u", b"payload", None)
    assert warc_archive.parse_record(record)[5] == b"payload"
    for damaged in (record.replace(b"payload", b"pay1oad"), record[:-1], record.replace(b"WARC/1.1", b"WRAC/1.1")):
        with pytest.raises(ValueError):
            warc_archive.parse_record(damaged)
    with pytest.raises(ValueError):
        list(warc_archive.read_archive(b"not an archive"))


def test_archive_records_may_be_longer_than_a_slice():
    pick = np.random.default_rng(6)
    records = [pick.integers(0, 256, size, np.uint8).tobytes() for size in (0, 1, 200_000, 65_536, 10, 65_537, 3)]
    encoder = zstandard.ZstdCompressor()
    data = b"".join(warc_archive.EMPTY_FRAME + encoder.compress(record) for record in records)
    assert list(warc_archive.read_archive(data)) == records
    with pytest.raises(ValueError):
        list(warc_archive.read_archive(data[:-1]))


@pytest.mark.parametrize("name", ["notice", "alert", "advert-box", "reader-comments", "site_notice"])
def test_notices_adverts_and_comments_are_left_out(name):
    other = f'<section class="{name}"><p>{"Much to say about something else entirely. " * 9}</p></section>'
    assert html_text.main_text(f"<body><article><p>A short article.</p>{other}</article>{other}</body>") == "A short article."


def test_pages_of_a_table(spark):
    rows = [(1, "u", "<p>Text &amp; more</p>", "x"), (1, "u", "<p>Text &amp; more</p>", "x"), (2, None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    assert sorted(map(tuple, html_text.extract_text(pages).collect())) == [(1, "u", "Text & more", 11)] * 2 + [(2, None, "", 0)]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_fractions_and_numerals_are_no_letters():
    model = language_id.LanguageModel(["en"], None, None, None, None)
    assert [model.identify(text)[0] for text in ("½", "² 3", "Ⅷ")] == ["und"] * 3


def test_main_text_of_a_page():
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='ad'>Buy this now, it is very cheap today</div><article><h1>Fish &amp; chips</h1><p>A long first\n paragraph "
        "<b>about</b> food.<p>Short.</article><div id=comments><p>I disagree with all of this, strongly.</p></div><footer>&copy; us</footer>"
    )
    assert html_text.main_text(page) == "Fish & chips\n\nA long first paragraph about food.\n\nShort."
    assert [html_text.main_text(html) for html in (None, "", "<p>", "<<<>>")][:3] == ["", "", ""]


def test_elements_around_the_article_are_kept():
    words = "Words of a made-up article that go on. " * 9
    article = f"<article><header class='entry-header'><h1>Headline</h1></header><p>{words}</article>"
    for around in ("<div class='content has-sidebar'>", "<div id='page' class='no-header'>", "<form action=/>", "<div class=widget>"):
        page = f"<body>{around}<nav><a href=/>Home</a></nav>{article}<div class='sidebar'><article>{words}</article></div>"
        assert html_text.main_text(page) == f"Headline\n\n{words.strip()}"
    assert html_text.main_text(f"<form><div><h1>Headline</h1><p>{words}</div><footer>Us</footer></form>") == f"Headline\n\n{words.strip()}"


def test_short_parts_of_an_article_are_kept():
    paragraph = "<p>" + "made up " * 62 + "</p>"
    table = "<table>" + "".join(f"<tr><td>cell {i}<td>{i}" for i in range(6)) + "</table>"
    section = "<section><h2>Parts</h2><ul>" + "".join(f"<li>A line of about forty letters, number {i}" for i in range(6)) + "</ul></section>"
    for tag in ("article", "div"):
        text = html_text.main_text(f"<body><nav>Home</nav><{tag}>{paragraph * 6}{table}{paragraph * 6}{section}</{tag}><footer>Us</footer>")
        assert len(text.split("\n\n")) == 12 + 12 + 7


def test_lattice_sums_all_segmentations():
    model = lattice_lm.PieceModel({"▁": -3.0, "a": -2.0, "b": -2.5, "▁a": -2.2, "ab": -3.0, "▁ab": -4.0}, -6.0, -1.0)
    paths = [-4.0, -2.2 - 2.5, -3.0 - 3.0, -3.0 - 2.0 - 2.5]
    assert model.word("ab") == pytest.approx(np.logaddexp.reduce(paths))
    words = ["a", "ab", "éa", "日b", "ab" * 20, "b" * 90]
    assert model.words(words) == pytest.approx([model.word(word) for word in words])


def test_text_scores(spark, odd_docs, no_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    from pyspark.sql import functions as F

    found = {row.doc_id: row for row in lattice_lm.score_documents(docs, F.col("doc_id") == 3, lattice_lm.piece_file()).collect()}
    words = {i: (text or "").lower().split() for i, text in enumerate(ODD_TEXTS)}
    counts = Counter(word for i, ws in words.items() if i != 3 for word in ws)
    total, kinds = sum(counts.values()) + len(ODD_TEXTS) - 1, len(counts) + 1
    for i, ws in words.items():
        seen = [*(counts[word] for word in ws), len(ODD_TEXTS) - 1]
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(seen), sum(c > 0 for c in seen), total)
        assert found[i].base_score == pytest.approx(sum(np.log10((c + 0.1) / (total + 0.1 * (kinds + 1))) for c in seen))
        assert found[i].score < 0
    assert lattice_lm.score_documents(no_docs, F.lit(False), lattice_lm.piece_file()).count() == 0


def test_text_statistics(spark, odd_docs):
    text = "a b c d e f g h x a b c d e f g h\nline\nline\n#$ |\n"
    docs = spark.createDataFrame([(1, text), (2, "z " * 20)], "doc_id long, text string")
    first, second = quality_rules.text_statistics(docs).orderBy("doc_id").collect()
    assert (first.n_words, first.word_chars, first.n_symbols, first.n_dup_lines, first.n_repeat_words) == (21, 28, 3, 1, 16)
    assert (second.n_words, second.n_repeat_words) == (20, 20)
    assert quality_rules.text_statistics(odd_docs).where("n_words is null or repeat_share is null").count() == 0


def test_learned_rules_find_the_threshold():
    pick = np.random.default_rng(4)
    values = {feature: pick.random(900) for feature in quality_rules.FEATURES}
    low = values["symbol_share"] > 0.7
    rules = quality_rules.learn_rules(values, low, np.arange(900) % 3 == 0)
    covered = np.any([quality_rules._covered(rule, values, 900) for rule in rules], axis=0)
    assert (covered == low).mean() > 0.97
    assert quality_rules.learn_rules(values, np.zeros(900, bool), np.arange(900) % 3 == 0) == []


def test_contained_items(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 2)
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    items = spark.createDataFrame([(1, item), (2, "never found in any of these texts"), (3, None), (4, "a")], "item_id long, text string")
    filler = " ".join(f"f{i}" for i in range(3000))
    texts = [f"{filler} {item.upper()}, {filler}", f"{filler} {item[:60]} {filler}", item[:-9], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(row.doc_id, row.item_id): row.containment for row in decontamination.contained_items(docs, items).collect()}
    assert found == {(0, 1): 1.0, (2, 1): 0.9}
    assert [(row.doc_id, row.item_id) for row in decontamination.contained_items(odd_docs, items).collect()] == [(3, 4)]
    assert decontamination.contained_items(no_docs, items).count() == 0


def test_toxic_phrases_of_ordinary_words():
    pick = random.Random(11)
    plain = [chr(97 + i // 8) + chr(97 + i % 8) + "word" for i in range(60)]

    def text(toxic: bool) -> str:  # both kinds have the same words; only the order of two of them differs
        phrase = plain[:2] if toxic else plain[1::-1]
        return " ".join(word for _ in range(80) for word in (phrase if pick.random() < 0.1 else [pick.choice(plain)]))

    pairs = Counter()
    for i in range(200):
        words = text(i % 2 == 1).split()
        pairs.update((i % 2, before, word) for before, word in zip([toxicity.START, *words], words, strict=False))
    model = toxicity.build_model([(*pair, n) for pair, n in pairs.items()])
    assert np.mean([model.ratio(text(True)) > model.ratio(text(False)) for _ in range(200)]) > 0.95


def test_toxicity_of_held_out_texts(spark, odd_docs, no_docs):
    pick = random.Random(5)
    plain = [f"w{i}" for i in range(60)]

    def text(toxic: bool) -> str:
        return " ".join(pick.choice(["badword", "awfulword"]) if toxic and pick.random() < 0.1 else re.sub(r"\d", lambda m: chr(97 + int(m[0])), pick.choice(plain)) for _ in range(80))

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df.select("doc_id", "text"), df.where("doc_id < 480").select("doc_id", "toxic"))
    assert np.mean([(model.probability(t) >= toxicity.THRESHOLD) == bool(toxic) for i, t, toxic in rows if i >= 480]) > 0.95
    assert all(model.probability(t) >= toxicity.THRESHOLD for t in ("badword", "Awfulword badword!", "badword awfulword badword"))
    assert toxicity.score(odd_docs, model).where("score between 0 and 1").count() == len(ODD_TEXTS) + 1
    assert 0 <= toxicity.fit(no_docs, df.select("doc_id", "toxic").limit(0)).probability("any text") <= 1


def test_pipeline_stages_keep_the_document_columns(spark, odd_docs, data_root):
    import corpus_pipeline

    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, os.path.join(data_root, "sf0.001"))
        assert docs.columns == odd_docs.columns
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data_root).columns == ["doc_id", "n_tokens", "token_ids"]
