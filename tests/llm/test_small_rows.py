"""Every corpus operator on rows made up for the test: nulls, empty texts, repeats, name clashes."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import bpe, class_model, exact, language, lines, mixing, quality, simhash, texts, toxicity, vectors
from tallyspark.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, score double, size int"
LONG = "many words " * 30_000
ODD = [
    (1, "The cat sat on the mat today", "en", "a", 1.0, 1), (2, "The cat sat on the mat today", "en", "a", None, 2),
    (3, None, None, None, None, None), (4, "", "en", "b", 0.0, 3), (5, "   \n\t ", None, "b", 0.0, 3),
    (6, "12 34 !!", "xx", None, 0.0, 3), (7, LONG, "en", "c", 0.0, 3), (7, LONG, "en", "c", 0.0, 3),
    (None, "no key at all here", "en", "c", 0.0, 3), (9, "été déjà vu à la plage ÉTÉ", "fr", "c", 0.0, 3),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(docs, "doc_id", "text").collect()}
    assert {(1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True), (7, 7, 2, True), (None, None, 1, True)} <= got
    assert exact.exact_duplicates(empty, "doc_id", "text").count() == 0


def test_mixing(docs, empty):
    sized = docs.withColumn("words", texts.word_count(F.col("text")))
    rows = mixing.with_copies(sized, "doc_id", "source", F.col("words")).collect()
    assert len(rows) == len(ODD) and all(0 <= r.copies <= 2 for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.words for r in rows))
    mixed = mixing.mix(sized, "doc_id", "source", F.col("words"))
    assert mixed.columns == sized.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.with_copies(empty, "doc_id", "source", F.col("size")).count() == 0


def test_small_sources_come_near_their_targets(spark):
    rng = np.random.default_rng(8)
    rows = [(i, "abcde"[i % 5], int(n)) for i, n in enumerate(rng.lognormal(5, 1, 300))]
    found = mixing.with_copies(spark.createDataFrame(rows, "doc_id long, source string, words long"), "doc_id", "source", F.col("words"))
    for r in found.groupBy("source", "target").agg(F.sum(F.col("words") * F.col("copies")).alias("taken")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.03)


def test_tokens_match_tiktoken_and_decode(docs, empty):
    tiktoken = pytest.importorskip("tiktoken")
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    vocabulary = bpe.read_vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for r in bpe.decode(bpe.encode(docs, "text", vocabulary), "token_ids", vocabulary).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == known.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "") and r.n_tokens * 4 == len(r.token_ids)
    checked = bpe.encode_and_check(docs.withColumn("round_trip", F.lit("clash")), "text", vocabulary)
    assert [r.round_trip for r in checked.collect()] == [True] * len(ODD)
    assert bpe.encode(empty, "text", vocabulary).count() == 0


def test_short_pieces_merge_like_long_ones():
    ranks = {bytes([b]): b for b in b"abc"} | {p: 300 + i for i, p in enumerate([b"ab", b"aa", b"bc", b"aab", b"abab", b"ca", b"caa"])}
    rng = np.random.default_rng(3)
    for size in range(40):
        piece = bytes(rng.choice(list(b"abc"), size).tolist())
        assert bpe.merged_short(piece, ranks) == bpe.merged(piece, ranks)


def test_perfect_hash_fills_every_slot():
    keys = [str(i).encode() for i in range(2000)]
    table = bpe.PerfectHash(keys)
    assert sorted(table.slot(k) for k in keys) == list(range(2000)) and table.slot(b"no key") == -1
    assert bpe.PerfectHash([]).slot(b"") == -1


def test_lines_keep_their_first_document(spark, docs, empty):
    rows = [(1, "own line one here\nPage 3 of 10 pages"), (2, "other own words there\nPage 4 of 10 pages"), (3, "Page 5 of 10 pages\nhi"), (4, None)]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"), "doc_id", "text").collect()}
    assert got == {1: (rows[0][1], 0), 2: ("other own words there", 1), 3: ("hi", 1), 4: (None, 0)}
    assert lines.drop_repeated_lines(docs, "doc_id", "text").count() == len(ODD)
    assert lines.drop_repeated_lines(empty, "doc_id", "text").count() == 0


def test_lines_keep_numbers_that_differ(spark):
    firsts = ["12 34 56", "| 12 | 34 |", "3 May 2021", "Order 12 of May was sent to 4 Elm Road"]
    others = ["78 90 11", "| 56 | 78 |", "17 May 1999", "Order 99 of May was sent to 7 Elm Road"]
    half = " ".join(f"common{c}" for c in "abcdefghij")
    rows = [(1, "\n".join([*firsts, half + " one two three four five six seven eight nine ten"])), (2, "\n".join([*others, half + " red green blue pink grey black white brown teal gold", firsts[1]]))]
    got = {r.doc_id: r.text.split("\n") for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"), "doc_id", "text").collect()}
    assert got == {1: rows[0][1].split("\n"), 2: [*others[:3], rows[1][1].split("\n")[4]]}


def test_lines_may_vary_anywhere(spark):
    words = [f"w{a}{b}" for a in "abcdefgh" for b in "klmnop"]
    few = [w if i % 6 else "other" for i, w in enumerate(words)]
    many = [w if i % 4 else "other" for i, w in enumerate(words)]
    rows = [(i, " ".join(w)) for i, w in enumerate((words, few, many))]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"), "doc_id", "text")
    assert {r.doc_id: r.dropped_lines for r in found.collect()} == {0: 0, 1: 1, 2: 0}


def test_lines_of_a_chain_go_for_those_that_stay(spark):
    chain = [[f"w{c}{'abcd'[i // 10]}" for i, c in enumerate("abcdefghij" * 4)]]
    for step in "xyz":  # each differs from the one before in 8 of 40 words
        at = 8 * "xyz".index(step)
        chain.append([f"new{step}{w}" if at <= i < at + 8 else w for i, w in enumerate(chain[-1])])
    found = lines.drop_repeated_lines(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(chain)], "doc_id int, text string"), "doc_id", "text")
    assert {r.doc_id: r.dropped_lines for r in found.collect()} == {0: 0, 1: 1, 2: 0, 3: 1}


def test_lines_equal_brute_force(spark):
    """Families of lines with a few words changed: of those that stay, no two follow one template."""
    rng = np.random.default_rng(12)
    rows = []
    for family in range(40):
        words = np.array([f"{'pqrs'[family % 4]}{'xyz'[family % 3]}{chr(97 + w)}" for w in rng.integers(0, 26, 12 + family % 17)], object)
        for _ in range(4):
            own = words.copy()
            own[rng.integers(0, len(own), len(own) // 10)] = "changed"
            rows.append(" ".join(own))
    rng.shuffle(rows)
    found = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string"), "doc_id", "text").collect()
    codes = lines.Codes()
    packed = [codes.of(r.encode().split()).tobytes() for r in rows]
    stays = sorted(r.doc_id for r in found if not r.dropped_lines)
    assert 40 <= len(stays) < len(rows)
    assert not [(i, j) for i in stays for j in stays if i < j and lines.same_template(packed[j], packed[i])]
    assert all(any(lines.same_template(packed[r.doc_id], packed[i]) for i in stays if i < r.doc_id) for r in found if r.dropped_lines)


def test_lines_that_meet_no_other_are_not_stored(spark, workdir, monkeypatch):
    def own(i):
        return " ".join(f"{w}{''.join('abcdefghij'[int(d)] for d in str(i))}" for w in "klmnopqrstuv")

    rows = [(i, own(i) + ("\na line that two documents have" if i < 2 else "")) for i in range(300)]
    monkeypatch.setattr(lines, "new_work_dir", lambda *_: f"{workdir}/lines")
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"), "doc_id", "text")
    assert {r.doc_id for r in found.where("dropped_lines > 0").collect()} == {1}
    assert 2 <= sum(pq.read_metadata(f).num_rows for f in Path(workdir).rglob("*.parquet") if f.is_file()) < 10


def test_components_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(i, i + 1) for i in range(400, 440)]
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b), near[b].add(a)

    def least(node):
        seen, todo = {node}, [node]
        while todo:
            todo += (new := near[todo.pop()] - seen)
            seen |= new
        return min(seen)

    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {n: least(n) for n in near if least(n) != n}


def test_simhash_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    roots = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = sorted({int(p ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, 2)))) for p in roots for _ in range(15)})
    monkeypatch.setattr(simhash, "PART", 8)  # cuts common segments into parts
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)], "print long, node long")
    got = {r.node: r.component for r in components(simhash.fingerprint_links(rows, 3)).collect()}
    pairs = [(i, j) for i, p in enumerate(prints) for j, q in enumerate(prints[:i]) if (p ^ q).bit_count() <= 3]
    want = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert pairs and got == want


def test_near_duplicates_on_odd_rows(docs, empty):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, "doc_id", "text").collect()}
    assert got[3] == got[4] == got[5] == (0, 3) and got[2][1] == 1 and got[7][1] == 7 and None in got
    assert simhash.near_duplicates(empty, "doc_id", "text").count() == 0


def test_likelihood_counts_words_and_ends(docs, empty):
    model = class_model.learn_class_model(docs, "text")
    got = {r.doc_id: r for r in class_model.score_texts(docs, "text", model).collect()}
    assert got[4].n_tokens == 1 and got[1].n_tokens == 8 and got[1].n_known == 8 and got[1].train_tokens == model.tokens
    assert all(r.score <= 0 and r.base_score <= 0 for r in got.values()) and got[1].size == 1
    untaught = class_model.learn_class_model(empty, "text")
    assert {r.n_known for r in class_model.score_texts(docs, "text", untaught).collect()} == {0}


def test_rare_words_get_classes_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT", 500)
    rng = np.random.default_rng(3)
    often = [w for i in range(class_model.COMMON) for w in (("the", "to")[i % 2], f"c{i}")]  # these fill the units of common words
    pairs = [(lead, f"{lead}{i}same") for lead in ("the", "to") for i in range(60)]
    rows = [(" ".join(often),)] * 40 + [(" ".join(w for at in rng.permutation(120) for w in pairs[at]),) for _ in range(20)]
    model = class_model.learn_class_model(spark.createDataFrame(rows, "text string"), "text")
    found = {r.word: r["class"] for r in model.counts.collect()}
    nouns, verbs = ({found[class_model.word_key(w.encode())] for lead, w in pairs if lead == own} for own in ("the", "to"))
    assert not nouns & verbs


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(300, 16))
    rows = np.concatenate([base, base[:100] + rng.normal(size=(100, 16)) * 0.3, base[:20]]).tolist()
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0, 2.0], [2.0, 4.0]]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vectors.near_vectors(df, "vec_id", "embedding").collect()}
    unit = np.array(rows[:420]) / np.linalg.norm(rows[:420], axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i].n_links for i in range(420)])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum() > 0
    assert [got[i].n_links for i in range(420, 427)] == [0, 0, 0, 0, 0, 1, 1] and got[426].component_id == 425
    assert vectors.near_vectors(df.limit(0), "vec_id", "embedding").count() == 0


def test_classifiers_on_odd_rows(spark, docs, empty):
    labels = spark.createDataFrame([(1, 1), (6, 0), (9, 1), (7, None)], "doc_id long, flag int")
    good = quality.score_quality(docs, "text", quality.learn_quality(docs, labels, "doc_id", "text", "flag"))
    toxic = toxicity.tag_toxicity(docs, "text", toxicity.learn_toxicity(docs, labels, "doc_id", "text", "flag"))
    spoken = language.identify_language(docs, "text", language.learn_languages(docs, "doc_id", "text", "lang"))
    for scored in (good, toxic, spoken):
        found = scored.collect()
        assert len(found) == len(ODD) and all(0 <= r.score <= 1 for r in found) and scored.columns.count("score") == 1
    assert {r.doc_id for r in spoken.collect() if r.lang_pred == "und"} == {3, 4, 5, 6}
    none = language.identify_language(docs, "text", language.learn_languages(empty, "doc_id", "text", "lang"))
    assert {r.lang_pred for r in none.collect()} == {"und"}
    assert quality.score_quality(docs, "text", quality.learn_quality(empty, labels, "doc_id", "text", "flag")).count() == len(ODD)


def test_toxic_marginals_equal_enumeration():
    emit, step, start = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.9, 0.1], [0.4, 0.6]]), np.array([0.8, 0.2])
    total, one = 0.0, np.zeros(3)
    for tags in np.ndindex(2, 2, 2):
        weight = start[tags[0]] * step[tags[0], tags[1]] * step[tags[1], tags[2]] * np.exp(emit[:3] @ tags)
        total, one = total + weight, one + weight * np.array(tags)
    assert toxicity.marginals(emit, np.array([3, 1]), step, start)[:3] == pytest.approx(one / total)
