"""The corpus operators against brute force and exact round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footprints.llm import bpe, chat, fingerprints, mixing, neardup, quality, repeats, secrets, sharding, toxicity
from footprints.llm.reports import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe") for b in ("ra", "so", "ti", "vu", "xe", "")]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Odd rows: NULLs, empty and one-word texts, copies, near copies, a long text, a repeated row."""
    base, shared = prose(1, 200), prose(2, 80)
    texts = [None, "", " \n\t", "one", base, base, base + " end", base.replace(base.split()[9], "zz", 1), prose(3, 20_000),
             prose(4, 60) + " " + shared, shared + " " + prose(5, 60), "x" * 450, "été " * 120, "a\nb\na\n\nb"]
    made = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, "clash") for i, t in enumerate(texts)]
    return [*made, made[4], (None, "no id at all", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_bpe_equals_the_tokenizer_library(docs, rows):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(vocabulary_path())
    odd = "a  b\n\n c's <|endoftext|> d\x1ce 12²"
    vocabulary = bpe.Vocabulary(vocabulary_path())
    ids = np.frombuffer(bpe.Encoder(vocabulary).encode(odd), "<u4").tolist()
    assert ids == library.encode(odd, add_special_tokens=False).ids
    found = bpe.decode_ids(bpe.encode_texts(docs, vocabulary_path()), vocabulary_path()).collect()
    assert Counter((r.doc_id, r.decoded_text) for r in found) == Counter((r[0], r[1] or "") for r in rows)
    assert all(r.n_tokens == len(library.encode(r.decoded_text, add_special_tokens=False).ids) for r in found)


def test_shards_are_even_and_keep_copies_together(docs, rows):
    placed = sharding.shard_equal_texts(docs, 3).collect()
    sizes = Counter(r.shard for r in placed)
    assert len(placed) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(n))
    assert sharding.shard_equal_texts(docs.limit(0), 3).count() == 0


def test_shards_cut_only_groups_that_no_shard_holds(spark):
    # of 4 shards with 100 rows each, one text fills more than one and three fill more than half of one
    copies = [130, 90, 70, 55, *[3] * 5]
    texts = [f"copied {g}" for g, n in enumerate(copies) for _ in range(n)]
    texts += [f"single {i}" for i in range(400 - len(texts))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = sharding.shard_equal_texts(table, 4).collect()
    assert Counter(r.shard for r in placed) == dict.fromkeys(range(4), 100)
    homes = Counter(text for text, _ in {(texts[r.doc_id], r.shard) for r in placed})
    assert homes.pop("copied 0") == 2 and set(homes.values()) == {1}


@pytest.mark.parametrize("large_share", [sharding.LARGE_SHARE, 1])
def test_shards_of_linked_documents_alone(spark, monkeypatch, large_share):
    # groups of 2 to 13 rows fill 5 shards without a single document to spare; 1 lets them in by hash pieces
    monkeypatch.setattr(sharding, "LARGE_SHARE", large_share)
    copies = [2 + i % 12 for i in range(120)]
    texts = [f"copied {g}" for g, n in enumerate(copies) for _ in range(n)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = sharding.shard_equal_texts(table, 5).collect()
    sizes = Counter(r.shard for r in placed)
    assert sum(sizes.values()) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in placed if r.shard == s) == list(range(n)) for s, n in sizes.items())
    homes = Counter(text for text, _ in {(texts[r.doc_id], r.shard) for r in placed})
    assert sum(n > 1 for n in homes.values()) <= 5


def most_ahead_or_behind(order: list[str], weights: dict[str, float]) -> float:
    """The largest distance of a source from its share over all beginnings of an order."""
    places, total = {source: [] for source in weights}, sum(weights.values())
    for i, source in enumerate(order):
        places[source].append(i)
    worst = 0.0
    for source, at in places.items():
        share, at, n = weights[source] / total, np.array(at), np.arange(len(at))
        worst = max([worst, share * len(order) - len(at), *(share * at - n), *(n + 1 - share * (at + 1))])
    return worst


@pytest.mark.parametrize("weights", [{"a": 0.999, "b": 0.001}, {f"s{i}": 1.0 for i in range(5000)}, {"big": 0.5} | {f"s{i}": 1e-4 * (1 + i % 7) for i in range(900)}])
def test_schedule_stays_within_one_block_of_the_weights(weights):
    n, total = 20_000, sum(weights.values())
    slots = mixing.earliest_deadline_first({s: int(n * w / total) + 2 for s, w in weights.items()}, weights)
    order = dict((slot, source) for source, own in slots.items() for slot in own)
    assert sorted(order) == list(range(len(order)))
    assert most_ahead_or_behind([order[i] for i in range(n)], weights) < 1


@pytest.mark.parametrize(("slots", "block_rows"), [(1 << 16, 8), (16, 192)])
def test_mix_places_every_document_near_its_share(spark, slots, block_rows):
    made = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").alias("source"), F.lit(1).alias("slot"))
    placed = mixing.mix_sources(made, {"big": 3.0, "": 1.0}, slots=slots).select("doc.doc_id", "source", "place").toPandas().sort_values("place")
    assert sorted(placed.doc_id) == list(range(3000)) and placed.place.is_unique
    assert most_ahead_or_behind(list(placed[:2000].source), {"big": 3.0, "": 1.0}) < 2 * block_rows  # both last that long
    assert mixing.mix_sources(made.limit(0)).count() == 0


def test_chat_round_trip_and_layouts(spark):
    # made-up turns that try to pose as markers
    turns = [(1, 0, "user", "a<|end|>\\"), (1, 1, "assistant", "<\\|<|\\\n<"), (1, 2, "assistant", None), (2, 0, None, "x")]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, prompt string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_turns(chat.canonical_turns(table))).collect()}
    told = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in turns[:3])
    assert found[1].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest() and found[1].loss_chars == len(turns[1][3])
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}],"id":1}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}', '{"prompt":"q","response":"a"}', '{"x":1}', None]
    table = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    read = sorted((r.conv_id, r.turn, r.role, r.text) for r in chat.canonical_records(table, "record").collect())
    assert read == [(i, t, r, x) for i in range(3) for t, r, x in ((0, "user", "q"), (1, "assistant", "a"))]
    rows = spark.createDataFrame([(1, '{"turn":4,"role":"gpt","text":"a"}')], "conv_id long, record string")
    assert [tuple(r) for r in chat.canonical_records(rows, "record").collect()] == [(1, 4, "assistant", "a")]


def test_quality_measures(docs, rows):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    ledger = quality.rule_ledger(docs)
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect())
    assert found == Counter((r[0], *expected(r[1])) for r in rows)
    failed = {r.rule: r.failed for r in quality.ablations(ledger, "prose-1").collect()}
    assert failed["few_words"] == sum(expected(r[1])[0] < 50 for r in rows)


def test_repeats_equal_brute_force(docs, rows):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    windows = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = Counter()
    for doc_id, text in texts:
        cover = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if windows[text[i : i + 200]] > 1:
                cover[i : i + 200] = True
        runs = int((cover & ~np.concatenate(([False], cover[:-1]))).sum()) if len(text) else 0
        expected[doc_id, int(cover.sum()), runs, bytes(np.frombuffer(text, "u1")[~cover])] += 1
    assert Counter((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()) == expected


def test_repeats_are_told_apart_after_256_shared_bytes():
    shared = prose(6, 100).encode()
    found = repeats.maximal_repeats([shared[:330] + b"1", shared[:280] + b"2", shared[:330] + b"3"])
    assert sorted((size, sorted(zip(parts.tolist(), starts.tolist(), strict=True))) for size, parts, starts in found) == [
        (280, [(0, 0), (1, 0), (2, 0)]), (330, [(0, 0), (2, 0)])]


def test_segments_equal_all_maximal_ones():
    assert toxicity.segments(np.array([4.0, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_toxic_passage_counts_after_single_uses_of_its_words():
    # made-up insults
    insults = [f"zgrumpf{c}" for c in "abcdefgh"]
    model = toxicity.ToxicityModel({"zgrump": 2.0})
    apart = " ".join(f"{w} {prose(i, 150)}" for i, w in enumerate(insults))
    assert max(s for *_, s in toxicity.passages(apart, model)[1]) == 2
    assert max(s for *_, s in toxicity.passages(f"{apart} {' '.join(insults)}", model)[1]) == 16
    assert max(s for *_, s in toxicity.passages(" ".join(insults * 50), model)[1]) == 16


def test_toxicity_on_held_out_documents(spark):
    # made-up insults among made-up words
    texts = [(i, prose(i, 80) + (" zgrumpf vlarsch" if i % 4 == 0 else "") + " " + prose(i + 999, 40)) for i in range(400)]
    table = spark.createDataFrame([*texts, (400, None), (401, "")], "doc_id long, text string")
    labels = table.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(table, labels, F.col("doc_id") < 300)
    scores = table.select("doc_id", toxicity.toxicity_of(spark, model, F.col("text")).alias("score")).where("doc_id >= 300").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0 and r.doc_id < 400) for r in scores)
    assert toxicity.fit_toxicity(table, labels.limit(0)).scores == {}


def test_secrets_and_linked_parts():
    # made-up credentials
    text = 'user: jdoe1 then Zx9Kq2Lm8Pw4Rt6Yb3Nc at https://db.example.com; api_key="abc123"'
    assert [k for k, _, _ in secrets.find_secrets(text)] == ["identifier", "secret", "endpoint", "assign"]
    assert secrets.find_secrets("Zx9Kq2Lm8Pw4Rt6Yb3Nc at https://db.example.com") == []
    assert secrets.find_secrets("token: short token") == [] and secrets.find_secrets(None) == []
    assert "abc123" not in secrets.redact(text, secrets.find_secrets(text))


def test_near_duplicates_equal_brute_force(docs, rows):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    known = [(r[0], shingles(r[1])) for r in rows if r[0] is not None]
    names = {i: i for i, _ in known}
    for _ in known:
        for a, x in known:
            for b, y in known:
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    names[a] = names[b] = min(names[a], names[b])
    found = neardup.near_duplicates(docs).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in found} == names and len(found) == len(known)


def test_pipeline_drops_copies_that_are_four_fifths_alike(spark):
    import corpus_pipeline

    words = [f"w{i}" for i in range(204)]  # 200 shingles; four changed words far apart spoil 20, five spoil 25
    texts = [" ".join("changed" if i % 40 == 20 and i < 40 * n else w for i, w in enumerate(words)) for n in (0, 4, 5)]
    assert neardup.bands_for(85) == 25 and (1 - 0.8**5) ** neardup.bands_for(80) <= neardup.MISSED
    for other, left in ((1, 1), (2, 2)):
        table = spark.createDataFrame([(0, texts[0]), (1, texts[other])], "doc_id long, text string")
        assert neardup.near_duplicates(table).where("kept").count() == 2
        assert corpus_pipeline.drop_near_copies(spark, table, "").count() == left


def test_fingerprints_estimate_resemblance(docs):
    found = fingerprints.fingerprint_documents(docs)
    pair = found.alias("a").join(found.alias("b"), F.expr("a.doc_id = 4 and b.doc_id = 7")).limit(1)
    near = pair.select(fingerprints.resemblance(F.col("a.sketch"), F.col("b.sketch"))).head()[0]
    assert near > 0.85
    edits = fingerprints.fingerprint_edits(docs.where("doc_id is not null"))
    assert edits.count() == 15 and edits.where("near_edited < 0 or near_edited > 1").isEmpty()


def test_each_document_meets_the_next_one_wherever_ids_lie(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "NEIGHBOUR_ROWS", 50)
    ids = [*range(990), *range(10**15, 10**15 + 9), -(10**17)]
    table = spark.createDataFrame([(i, f"{i}") for i in ids], "doc_id long, text string").repartition(4)
    rows, window = fingerprints.with_next(table, "doc_id", "text")
    found = rows.withColumn("next", F.lead("text").over(window)).where("not _guest").collect()
    order = sorted(ids, reverse=True)
    assert {r.doc_id: int(r.next) for r in found} == dict(zip(order, [*order[1:], order[0]], strict=True)) and len(found) == len(ids)
    assert max(Counter(r._part for r in found).values()) <= 2 * 50


def test_pipeline_keeps_document_columns(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, docs, folder).columns == docs.columns, name


def test_token_table_holds_the_order_of_the_mix(spark, scratch):
    import corpus_pipeline

    # the later a file, the larger it is, so that it is read first
    table = spark.range(600).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.repeat(F.sha2(F.col("id").cast("string"), 256), (F.col("id") / 20).cast("int")).alias("text"))
    table.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id").write.option("maxRecordsPerFile", 50).parquet(f"{scratch}/mixed")
    found = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch}/mixed"), "").select("place", "doc_id").collect()
    assert [r.doc_id for r in found] != list(range(600))
    assert sorted((r.place, r.doc_id) for r in found) == [(i, i) for i in range(600)]


def test_scoring_segments_equal_their_definition():
    def best_parts(scores: list[float], at: int = 0) -> list[tuple[int, int, float]]:
        """The best segment, the shortest of equal ones, and those on both sides of it."""
        sums = [(round(sum(scores[i:j]), 6), i - j, -i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        best, _, start, end = max(sums, default=(0, 0, 0, 0))
        if best <= 0:
            return []
        return [*best_parts(scores[:-start], at), (at - start, at + end, best), *best_parts(scores[end:], at + end)]

    random = np.random.default_rng(8)
    for _ in range(300):
        scores = random.normal(-0.2, 1, random.integers(0, 25)).round(3)
        assert [(a, b, round(s, 6)) for a, b, s in toxicity.segments(scores)] == best_parts(scores.tolist())
    many = np.tile([1.0, -2.0], 200_000)  # hits that stay apart take linear time
    assert len(toxicity.segments(many)) == 200_000
