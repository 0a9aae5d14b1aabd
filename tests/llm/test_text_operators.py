"""Text operators against plain re-computations, on small made-up rows with nulls, copies and ties."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens.llm import chat, decontaminate, languages, linededup, mixture, pages, quality, simhash, tokens, toxicity

DOC = "doc_id long, text string, source string, size string, n_lines string, key string"
BLANKS = " \t\n\r\x0b\x0c"


def _docs(spark, texts, sources=("a", "b", None)):
    """Documents with columns whose names the operators use themselves."""
    rows = [(k, t, sources[k % len(sources)], "x", "y", "z") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


SENTENCE = "the quick brown fox jumps over the lazy dog while seven more words follow it home again tonight"
TEXTS = [
    None, "", "   ", "word", SENTENCE, SENTENCE, SENTENCE + " x", "A shared line\n" + SENTENCE.upper(), " a SHARED line\t\nother\n\n",
    "é ü 漢字 🎈 \\ %s" % SENTENCE, "\n\n\n", "long " * 3000 + "end",
]


def test_every_operator_takes_an_empty_table(spark):
    docs = _docs(spark, TEXTS).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert decontaminate.find_leaks(docs, items).isEmpty()
    assert simhash.near_duplicates(docs).isEmpty()
    assert linededup.drop_common_lines(docs).isEmpty()
    assert mixture.mixed_texts(mixture.mix_sources(docs)).isEmpty()
    assert quality.judge_documents(docs, labels).isEmpty()
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).isEmpty()
    assert languages.identify_languages(docs, languages.fit_languages(docs, lang="source")).isEmpty()
    assert chat.format_conversations(turns).isEmpty()


def test_common_lines_go_from_every_document(spark):
    texts = [f"Shared\t\nown {k}\n\n sHARED" for k in range(4)] + ["shared", "x\nshared x", *TEXTS]
    rest = linededup.drop_common_lines(_docs(spark, texts), min_docs=5, batches=3)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rest.collect()}
    key = lambda line: line.strip(BLANKS).lower()
    known = dict(enumerate(texts))
    counts = Counter(k for _, t in {(k, t) for k, t in known.items()} for k in {key(x) for x in (t or "").split("\n")} - {""})
    for k, t in known.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if counts[key(x)] < 5]
        assert got[k] == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert rest.columns == ["doc_id", "text", "source", "size", "n_lines", "key", "n_dropped"]


def test_line_runs_merge_into_levels(spark):
    runs = linededup.LineRuns(min_docs=3, fanout=2)
    for batch in ([1, 1, 2], [1, 2], [2, 3, 3], [3, 4], [1, 1]):
        runs.add(spark.createDataFrame([(k, k) for k in batch], "h1 long, h2 long"))
    assert sorted(r.h1 for r in runs.common_keys().collect()) == [1, 2, 3]
    assert max(runs.counts) >= 1


def test_later_batches_leave_common_lines_out(spark):
    runs = linededup.LineRuns(min_docs=2)
    for batch in ([1, 1, 2], [1, 2, 3], [1, 2, 3]):
        runs.add(spark.createDataFrame([(k, k) for k in batch], "h1 long, h2 long"))
    assert [sorted((r.h1, r.n) for r in run.collect()) for run in runs.runs(runs.counts)] == [[(1, 2), (2, 1)], [(2, 1), (3, 1)], [(3, 1)]]
    assert sorted(r.h1 for r in runs.common_keys().collect()) == [1, 2, 3]


def test_a_rare_kind_of_poor_document_is_learned_whatever_the_partitions(spark):
    """Made-up statistics: one row in fifty is all capitals, and poor labels without a pattern stand between."""
    counts = ["word_chars", "n_words", "n_symbols", "n_distinct_words", "n_short_words", "n_capitals", "n_repeat_words", "n_dup_lines"]
    rows = [(k, k % 50 == 0 or k % 97 == 0, 500, 100, 0, 80 + k % 9, 20 + k % 7, 400 if k % 50 == 0 else 10 + k % 5, 0, 0) for k in range(1500)]
    labelled = spark.createDataFrame(rows, "key long, poor boolean, " + ", ".join(f"{c} long" for c in counts))
    learned = [quality.learn_rules(labelled.repartition(n)) for n in (1, 7)]
    assert learned[0] == learned[1]
    caught = labelled.filter(quality.verdict(learned[0]).isNotNull()).select("key").collect()
    assert {r.key for r in caught} >= set(range(0, 1500, 50)) and len(caught) <= 33


def test_more_text_needs_more_shards(spark):
    docs = spark.createDataFrame([("x" * 1000,)] * 40 + [(None,)], "text string")
    assert [mixture.shard_count(docs, 1.5, "text", size, 2) for size in (10**6, 30_000, 10_000)] == [2, 2, 6]
    assert mixture.shard_count(docs.limit(0)) == mixture.MIN_SHARDS


def test_stages_keep_columns_of_any_name(spark):
    """Made-up extra columns carry every name that the operators use themselves."""
    import corpus_pipeline

    extra = ["order", "blocks", "source_tag", "group", "start", "size", "target", "takes", "lang_pred", "score", "rejected", "n_lines", "n_dropped",
             "key", "doc", "row", "name", "r1", "r2", "dropped", "spans", "items", "fingerprint", "component_id", "words", "before", "column_1"]
    rows = [(k, f"{SENTENCE} {k} {SENTENCE[k:]}", "en", "web", *(f"{c}{k}" for c in extra)) for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in extra))
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert sorted(map(tuple, stage(spark, docs, "").collect())) == rows
    kept = simhash.keep_first(docs, 4, 0).collect()
    assert kept and {tuple(r) for r in kept} <= set(rows)
    none = spark.createDataFrame([], "item_id string, text string")
    assert sorted(map(tuple, decontaminate.drop_leaking(docs, none).collect())) == rows
    mixed = mixture.mix_sources(docs)
    own = [c for c in docs.columns if c not in ("size", "target", "takes")]
    assert sorted(map(tuple, mixed.select(own).collect())) == sorted(map(tuple, docs.select(own).collect()))
    assert {r.doc_id for r in corpus_pipeline.mix_to_targets(spark, docs, "").collect()} == set(range(4))


def test_insults_of_a_rare_language_are_learned(spark):
    """Made-up vocabularies: one toxic text in fifty is in the second language."""
    import random

    rng = random.Random(3)
    vocabulary = {"xx": ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)], "yy": ["".join(rng.choices("ijklmnop", k=6)) for _ in range(300)]}
    rows = []
    for k in range(4000):
        bad = k % 8 == 0
        lang = "yy" if k % 400 == 0 or not bad and k % 9 == 0 else "xx"
        words = rng.choices(vocabulary[lang], k=30) + (rng.choices({"xx": ["blarg", "snorf"], "yy": ["qwirt"]}[lang], k=3) if bad else [])
        rows.append((k, " ".join(words), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"))
    fresh = [" ".join(rng.choices(vocabulary["yy"], k=30) + ["qwirt"] * (k % 2) * 3) for k in range(40)]
    assert [model.score(text) >= 0.5 for text in fresh] == [k % 2 == 1 for k in range(40)]


def test_near_duplicates_match_all_pairs(spark):
    base = SENTENCE.split() * 12
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 90, 9)]
    texts = [*TEXTS, " ".join(base), *near]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    group = {k: k for k in found}
    for a in found:
        for b in found:
            if ((found[a][0] ^ found[b][0]) & (2**64 - 1)).bit_count() <= 4:
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    assert {k: c for k, (_, c) in found.items()} == group
    assert found[4] == found[5] and found[0] == found[1] == (0, 0)


def test_pipeline_stages_take_missing_and_repeated_ids(spark):
    import corpus_pipeline

    german = "der schnelle braune fuchs springt heute wieder über den faulen hund und sieben weitere wörter folgen ihm nach hause"
    texts = [(None, SENTENCE, "en"), (None, german, "de"), (1, SENTENCE, None), (1, german, None), (2, SENTENCE, "en"), (2, SENTENCE, "en"), (3, None, "en")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    named = [tuple(r) for r in corpus_pipeline.name_languages(spark, docs, "").collect()]
    assert Counter(named) == Counter((k, t, "en" if t == SENTENCE else "de") for k, t, _ in texts if t)
    first = simhash.keep_first(docs.filter("text is not null"))
    assert sorted((r.doc_id, r.text) for r in first.collect()) == [(1, german), (1, SENTENCE)]
    assert [tuple(r) for r in simhash.keep_first(docs.limit(1)).collect()] == texts[:1]
    item = spark.createDataFrame([("a", german)], "item_id string, text string")
    assert Counter(r.doc_id for r in decontaminate.drop_leaking(docs, item).collect()) == Counter([None, 1, 2, 2, 3])


def test_bit_planes_find_every_close_pair():
    import numpy as np

    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 150, np.uint64)
    values[50:100] = values[:50] ^ (np.uint64(1) << rng.integers(0, 63, 50, np.uint64))
    values[100:] = values[:50] ^ np.uint64(0b11111)
    for radius in (1, 3, 4, 5):
        want = np.triu(np.bitwise_count(values[:, None] ^ values[None]) <= radius, 1)
        assert (simhash.close_pairs(values, radius) == want).all()


def test_windows_of_short_texts_and_shared_passages():
    """Texts shorter than a window, and a passage that several items repeat."""
    import numpy as np

    windows = decontaminate.WindowSet([("a", "x y z x y z"), ("b", "w x y z"), (None, "x y z"), ("c", "q")], 3)
    ids = lambda text: np.array([windows.numbers.get(w, -1) for w in decontaminate.normal_words(text)], np.int32)
    found = lambda text: {(int(at), size): windows.owner_names(int(s)) for size, places, sets in windows.find(ids(text)) for at, s in zip(places, sets)}
    assert found("") == found("x") == {}
    assert found("q") == {(0, 1): {"c"}}
    assert found("w x y z x ? new") == {(0, 3): {"b"}, (1, 3): {"a", "b"}, (2, 3): {"a"}}


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 60])
def test_leaks_match_a_plain_search(spark, block_bytes):
    items = [(1, SENTENCE), (2, "Quick, brown"), (3, None), (4, "!!"), (None, "seven more"), (2, "漢字 🎈"), (5, "dog while " * 8)]
    found = decontaminate.find_leaks(_docs(spark, TEXTS), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    split = lambda t: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row in found.collect():
        words, hit, owners = split(TEXTS[row.doc_id]), set(), set()
        for item, text in items:
            own = split(text)
            size = min(10, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if size else ()
            for k in range(len(words)):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    owners |= {str(item)} if item else set()
        assert (row.n_words, row["items"]) == (len(words), sorted(owners))
        assert {k for s in row.spans for k in range(s["first"], s["end"])} == hit


def test_mix_meets_targets_and_shares_blocks_out(spark):
    texts = [" ".join(f"w{k}_{j}" for j in range(50 + 37 * k % 400)) for k in range(90)] + [None, ""]
    mixed = mixture.mix_sources(_docs(spark, texts), shards=5, block_words=16)
    rows = mixed.withColumn("taken", mixture.taken_words()).collect()
    words = [len((t or "").split()) for t in texts]
    by_source = {s: sum(w for k, w in enumerate(words) if ("a", "b", None)[k % 3] == s) for s in ("a", "b", None)}
    assert all(r.taken <= 2 * words[r.doc_id] and r.source_size == by_source[r.source] for r in rows)
    for source in by_source:
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 16
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * sum(words)) < 1e-6
    parts = mixture.mixed_texts(mixed).collect()
    assert {p.shard for p in parts} == set(range(5))
    for p in parts:
        pieces = re.findall(r"\s*\S+\s*", texts[p.doc_id], re.ASCII)
        assert p.text == "".join(pieces[p.first : p.first + len(p.text.split())])
    assert sum(len(p.text.split()) for p in parts) == sum(r.taken for r in rows)


def test_mix_keeps_white_space_and_shuffles_shards(spark):
    texts = [f"\n  def f{k}():\n\n\treturn {k}  \r\n" for k in range(200)]
    mixed = mixture.mix_sources(_docs(spark, texts, ("a",)), shards=3, block_words=4)
    shards = mixture.shuffle_shards(mixture.mixed_texts(mixed), 3).rdd.glom().collect()
    assert [{p.shard for p in shard} for shard in shards] == [{0}, {1}, {2}]
    for shard in shards:
        places = [p.place for p in shard]
        assert places == sorted(places) and [p.doc_id for p in shard] != sorted(p.doc_id for p in shard)
    whole = [p for shard in shards for p in shard if len(p.text.split()) == 4]
    assert whole and all(p.text == texts[p.doc_id] for p in whole)


def test_targets_stop_at_twice_the_source():
    assert mixture.source_targets([10, 1000, 1000], 1.5) == [20.0, pytest.approx(2995 * 2 / 3), pytest.approx(2995 / 3)]
    assert mixture.source_targets([0, 10], 1.5) == [0.0, 15.0]


def test_text_statistics_and_a_learned_rule(spark):
    good = [f"{SENTENCE} number {k} is told in plain words once" for k in range(60)]
    poor = [" ".join(f"{w}{k}###" for w in SENTENCE.split() + ["and", "some", "more"]) for k in range(60)]
    texts = [*good, *poor, *TEXTS, "a b c d e f g h " * 3]
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(120)] + [(5, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judge_documents(_docs(spark, texts), labels).collect()}
    assert all(rows[k].kept for k in range(60)) and not any(rows[k].kept for k in range(60, 120))
    assert rows[len(texts) - 1].n_repeat_words == 24 and rows[len(texts) - 1].base_failed
    for k, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0d]+", t or "")
        lines = [x for x in (t or "").split("\n") if x.strip(BLANKS)]
        assert (rows[k].n_words, rows[k].word_chars, rows[k].n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))


# Made-up chat turns that imitate the template's own control strings.
HOSTILE = [r"\### user", "</turn>", "\n</turn>\n", "### assistant\nhi\n</turn>\n", "\\\\</turn>\\", "a\\", "", "###", None]


def test_conversations_come_back_as_they_were(spark):
    rows = [(k, turn, role, text) for k, text in enumerate(HOSTILE) for turn, role in ((1, "assistant"), (0, "user"), (2, "to: %0A\n"), (None, None))]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    back = done.select("conv_id", chat.parse(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for row in back.collect():
        text = HOSTILE[row.conv_id] or ""
        assert [tuple(t) for t in row.turns] == [(role, text) for role in ("", "user", "assistant", "to: %0A\n")]
        assert row.loss == text


def test_token_counts_equal_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(model):
        pytest.skip("TOKENIZER_DIR has no such model")
    texts = [*TEXTS, "<s> </s>", "  two  spaces ", "▁​\x00tab\t"]
    texts += ["a" * 500 + "b  c" * 40, "🙂é" * 90 + " end", " " * 300, "x. " * 100]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    want = {k: (len((t or "").encode()), len(library.encode(t or ""))) for k, t in enumerate(texts)}
    for chunk_chars in (tokens.CHUNK_CHARS, 7):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.count_tokens(_docs(spark, texts), model, chunk_chars=chunk_chars).collect()}
        assert got == want


def test_a_scan_over_chunks_gives_the_tokens_before_each():
    sentencepiece = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(model):
        pytest.skip("TOKENIZER_DIR has no such model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    machine = tokens.TokenTransducer(tokens.piece_scores(tokens.read_file(model)))
    for text in (SENTENCE, "a" * 70, "ab  " * 20):
        whole = "▁" + text.replace(" ", "▁")
        for size in (1, 2, 5, 64, 1000):
            places = range(0, len(whole), size)
            found = machine.scan([machine.chunk_map(whole[k : k + size]) for k in places])
            assert found == [*(len(library.encode(text[: k - 1])) if k > 1 else k for k in places), len(library.encode(text))]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.</div>
<header><p>Site name</p></header><article><h1>Head &amp; line</h1><p>First <b>bold<br> part</b> of   the text, long enough to count.<p>Second&nbsp;paragraph
here.</p><div class="share-buttons">Share</div><form><p>Your mail</p></form><section id="comments"><p>Nice article!</p></section></article>
<aside><p>Read more</p></aside><footer>&copy; us</footer><script>var t="</p>";</script></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<div>" * 3000 + "deep"), (5, "u", "<p>plain words & no end"), (1, "u", PAGE)]
    got = [(r.page_id, r.text) for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    article = "Head & line\nFirst bold part of the text, long enough to count.\nSecond paragraph here."
    assert sorted(got) == [(1, article), (1, article), (2, ""), (3, ""), (4, "deep"), (5, "plain words & no end")]


def test_page_without_an_article_element_gives_its_densest_part():
    body = "".join(f"<p>{SENTENCE} {k}.</p>" for k in range(5))
    menu = "".join(f"<li><a href=/{k}>Item {k}</a></li>" for k in range(30))
    assert pages.main_text(f"<body><ul>{menu}</ul><div>{body}</div></body>") == "\n".join(f"{SENTENCE} {k}." for k in range(5))


@pytest.mark.parametrize("article", ["<article>%s</article>", "<div>%s</div>"])
@pytest.mark.parametrize("wrapper", [
    "<form>%s</form>", '<div class="has-sidebar">%s</div>', '<div class="content no-ads">%s</div>', '<div id="search-engines-explained">%s</div>',
    '<div class="post comments-open">%s</div>'])
def test_an_article_in_a_marked_wrapper_is_kept(article, wrapper):
    story = "".join(f"<p>{SENTENCE} {k}.</p>" for k in range(5))
    menu = "".join(f"<li><a href=/{k}>Item {k}</a></li>" for k in range(20))
    page = f"<body><ul>{menu}</ul>{wrapper % (article % story)}<footer><p>{SENTENCE}</p></footer></body>"
    assert pages.main_text(page) == "\n".join(f"{SENTENCE} {k}." for k in range(5))


def test_all_articles_of_a_story_are_kept_and_comments_are_not():
    story = "".join(f"<p>{SENTENCE} {k}.</p>" for k in range(5))
    lines = "\n".join(f"{SENTENCE} {k}." for k in range(5))
    two = f"<body><article><h1>One</h1>{story}</article><div class=ad><p>Buy!</p></div><article><h2>Two</h2>{story}</article></body>"
    assert pages.main_text(two) == f"One\n{lines}\nTwo\n{lines}"
    talk = f"<body><article><h1>One</h1>{story}</article><section id=comments><article class=comment>{story * 3}</article></section></body>"
    assert pages.main_text(talk) == f"One\n{lines}"


def test_languages_and_toxicity_on_held_out_texts(spark):
    """Made-up vocabularies stand for two languages and for insults in one of them."""
    import random

    rng = random.Random(0)
    vocabulary = {"xx": ["lorem", "ipsum", "dolor", "amet", "tempor"], "yy": ["kuva", "talo", "metsa", "jarvi", "saari"]}
    rows = []
    for k in range(600):
        lang, bad = ("xx", "yy")[k % 2], k % 6 == 0
        words = rng.choices(vocabulary[lang], k=40) + (rng.choices(["blarg", "snorf"], k=4) if bad else [])
        rows.append((k, " ".join(rng.sample(words, len(words))), lang if k % 7 else None, int(bad)))
    rows += [(1000, None, "xx", 0), (1001, "123 !", "yy", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    held = languages.held_out("doc_id")
    named = {r.doc_id: r for r in languages.identify_languages(docs, languages.fit_languages(docs.filter(~held))).collect()}
    assert all(named[k].lang_pred == ("xx", "yy")[k % 2] and not named[k].rejected for k in range(600))
    assert named[1000].lang_pred == named[1001].lang_pred == "und" and named[1000].rejected
    model = toxicity.fit_toxicity(docs.filter(~held), docs.filter(~held).select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[k] >= 0.5) == (k % 6 == 0) for k in range(600)) and scores[1000] < 0.5


def test_texts_in_a_language_not_learned_are_rejected(spark):
    """Made-up vocabularies stand for three languages; the third borrows words and is left out of training."""
    import random

    rng = random.Random(1)
    vocabulary = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(80)]
                  for lang, letters in (("xx", "abcdefgh"), ("yy", "ijklmnop"), ("zz", "qrstuvwz"))}
    vocabulary["zz"] += vocabulary["xx"][:40]
    rows = [(k, " ".join(rng.choices(vocabulary[lang], k=k % 100 + 1)), lang) for k, lang in enumerate(["xx", "yy", "zz"] * 600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit_languages(docs.filter(~languages.held_out("doc_id") & (F.col("lang") != "zz")))
    found = languages.identify_languages(docs.filter(languages.held_out("doc_id")), model).collect()
    long_foreign = [r.rejected for r in found if rows[r.doc_id][2] == "zz" and r.doc_id % 100 >= 25]
    assert sum(long_foreign) >= 0.95 * len(long_foreign)
    learned = [r for r in found if rows[r.doc_id][2] != "zz"]
    assert sum(r.rejected for r in learned) <= 0.01 * len(learned)
