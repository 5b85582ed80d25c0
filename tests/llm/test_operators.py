"""The corpus operators against plain versions of them, on small tables made up for the tests."""

import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark import Broadcast, SparkContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from segmenta.llm import bpe, class_model, language, ngram_join, packing, quality, search, simhash, toxicity, urls
from segmenta.llm.words import words

# Made-up odd texts: empty, white space only, other scripts, special tokens, long words and copies.
ODD = [None, "", "  \n\t ", "one", "a  b   c\n\n d", "x\x1c\x1dy", "don't WE'LL 1234 ½²", "ΑΣ Σ é İ", "<|endoftext|>x <|endoftext|>\n\n",
       "a" * 3000, "word " * 5000, "copy of a text with eight words here", "copy of a text with eight words here"]


def docs(spark, texts, **more):
    """``documents`` rows with these texts, and a column whose name clashes with inner ones."""
    rows = [(i, t, ["en", None][i % 2], f"src{i % 3}", len(t) if t else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, ids string")


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    made = {"en": "the of and ing tion er".split(), "de": "der und ung keit sch ein".split()}
    return [(lang, " ".join(rng.choice(parts) + rng.choice(parts) for _ in range(80))) for lang, parts in made.items() for _ in range(60)]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_the_librarys(name):
    rng = random.Random(1)
    texts = [t or "" for t in ODD] + ["".join(rng.choice("ab  \n't1é́Σ_.中") for _ in range(40)) for _ in range(500)]
    expected = Tokenizer.from_file(path(name)).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in bpe.Tokenizer(bpe.read_spec(path(name))).encode(texts)] == [e.ids for e in expected]


def test_decoding_gives_the_text_back(spark):
    encode, decode = bpe.codec(spark, path("byte_bpe_50k.json"))
    rows = docs(spark, ODD).select("text", encode("text").alias("n")).select("text", decode("n").alias("back")).collect()
    assert [r.back for r in rows] == [r.text or "" for r in rows]


def test_packing_places_every_token_once(spark):
    expected = {i: [*e.ids, 2] for i, e in enumerate(Tokenizer.from_file(path("word_bpe_49k.json")).encode_batch(
        [t or "" for t in ODD], add_special_tokens=False))}
    pieces = sorted(packing.pack(docs(spark, ODD), path("word_bpe_49k.json"), 2, 256).collect(), key=lambda r: (r.doc_id, r.start))
    found = {i: b"" for i in expected}
    for p in pieces:
        assert p.start * 4 == len(found[p.doc_id]) and p.doc_tokens == len(expected[p.doc_id])
        found[p.doc_id] += p.ids
    assert {i: np.frombuffer(b, "<u4").tolist() for i, b in found.items()} == expected
    filled = Counter()
    for p in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in filled.values())


def test_no_document_is_cut_while_a_sequence_can_take_it(spark):
    sizes = np.random.default_rng(1).integers(1, 700, 3000)
    room, used, cut = packing.rooms(int(sizes.sum()), 1024), Counter(), Counter()
    pieces = packing.assign(sizes, 1024)
    for doc, _, length, seq, offset in pieces:
        if length < sizes[doc] and not cut[doc]:
            assert max(r - used[i] for i, r in enumerate(room)) < sizes[doc]
        cut[doc] += length < sizes[doc]
        assert offset == used[seq]
        used[seq] += length
    assert [used[i] for i in range(len(room))] == room


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 60)])
def test_near_duplicates_equal_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts = list(ODD)
    for length in (1, 4, 9, 20, 60, 200):
        base = [f"w{rng.randrange(300)}" for _ in range(length)]
        for edits in (0, 1, 1, 2, length // 25, length // 12):
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(length)] = f"v{rng.randrange(300)}"
            texts.append(" ".join(own))
    sets = []
    for t in texts:
        w = words(t)
        sets.append(set(zip(*(w[i:] for i in range(size)))) or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a] | sets[b])):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    found = ngram_join.near_duplicate_components(docs(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_languages_of_held_out_texts(spark, prose):
    table = spark.createDataFrame([(i, t, l) for i, (l, t) in enumerate(prose)], "doc_id long, text string, lang string")
    model = language.fit(table.where("doc_id % 2 = 0"))
    found = table.where("doc_id % 2 = 1").select("lang", language.identify(model, table)("text").alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in found)
    odd = docs(spark, [None, "", "123 !"]).select(language.identify(model, table)("text").alias("p")).collect()
    assert {r.p.lang for r in odd} == {language.UNKNOWN}


def test_foreign_texts_are_dropped(spark, prose):
    # Made-up secrets and numbers do not make a text foreign.
    foreign = ["Сегодня в городе прошёл большой праздник.", "今天城市里举行了盛大的节日活动，很多人走上街头。",
               "أقيم اليوم احتفال كبير في المدينة", "xq zkvj wpfh qqzt bnmx ghjk rtzp vwxq", "123 !", None]
    own = [t for _, t in prose] + ["4734663219866878 token = '40d78a45c418324758e099eb7cb8' theand ofing theof."]
    rows = [(i, t, prose[i][0] if i < len(prose) else None) for i, t in enumerate(own + foreign)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_language(spark, table, "").collect()} == set(range(len(own)))


def test_urls_follow_the_longest_rule_and_their_host(spark):
    rules = [("block", "net/"), ("allow", "a.net/en/")]
    link = '<a href="https://spam.net/x">x</a>'
    pages = [(1, "http://A.net/en/1?q", ""), (2, "https://b.a.net/de/1#x", None), (3, None, ""), (4, "no-host", ""),
             (5, "http://farm.org", link), (6, "http://spam.net/x", ""), (7, "http://good.org/a", "")]
    found = {r.page_id: tuple(r)[1:] for r in urls.judge(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert found == {1: ("a.net", "/en/1", "a.net/en/", "allow"), 2: ("b.a.net", "/de/1", "net/", "block"), 3: ("", "", None, "allow"),
                     4: ("", "", None, "allow"), 5: ("farm.org", "", None, "block"), 6: ("spam.net", "/x", "net/", "block"),
                     7: ("good.org", "/a", None, "allow")}


def test_hosts_with_few_blocked_pages_stay(spark):
    pages = [(100 * h + i, f"http://{host}/{'de' if i < 3 else 'en'}/{i}", "") for h, host in enumerate(["a.com", "www.a.com"])
             for i in range(20)]
    found = urls.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "a.com/de/")]).collect()
    assert len(found) == 40 and all((r.verdict == "block") == (r.page_id % 100 < 3) for r in found)


def test_hosts_under_one_public_suffix_are_strangers(spark):
    pages = [(10 * h + i, f"http://{'bad' if h < 6 else 'good'}{h}.co.uk/{'x' if h < 6 else 'y'}/{i}", "") for h in range(10) for i in range(5)]
    found = urls.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "co.uk/x/")]).collect()
    assert all((r.verdict == "block") == r.host.startswith("bad") for r in found)


def test_pipeline_stages_keep_different_texts(spark, prose, tmp_path):
    """Documents without an own id stay if their texts differ; near copies and bad texts go."""
    texts = [t for _, t in prose[:6]]
    rows = [(i, t, "en", "s", len(t)) for i, t in zip([1, 1, None, None, 5, 6], texts)] + [(7, texts[0], "en", "s", 9), (1, texts[1], "en", "s", 9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_distinct(spark, table, "")
    assert kept.columns == table.columns and sorted(r.text for r in kept.collect()) == sorted(texts)
    own = corpus_pipeline.keep_distinct(spark, table.where("doc_id > 1"), "").collect()
    assert sorted(r.doc_id for r in own) == [5, 6, 7]

    # Made-up junk: each word of a text followed by symbols.
    junk = [" ".join(f"{w}###" for w in t.split()) for _, t in prose]
    both = [(i, t, lang, "s", len(t)) for i, (t, lang) in enumerate([(t, lang) for lang, t in prose] + [(t, "en") for t in junk])]
    spark.createDataFrame(both, table.schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < len(prose))) for i in range(0, 2 * len(prose), 2)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(range(len(prose)))


def test_search_equals_scoring_every_document(spark, prose):
    texts = [t for _, t in prose] + ODD
    table = docs(spark, texts)
    found = search.top_k(table, table.where("doc_id % 20 = 0"), 5).collect()
    bags = [Counter(words(t)) for t in texts]
    seen, mean = Counter(w for b in bags for w in b), sum(b.total() for b in bags) / len(bags)
    for q in range(0, len(texts), 20):
        scores = []
        for d, bag in enumerate(bags):
            norm = search.K1 * (1 - search.B + search.B * bag.total() / mean)
            s = sum(np.log(1 + (len(texts) - seen[w] + 0.5) / (seen[w] + 0.5)) * bag[w] * (search.K1 + 1) / (bag[w] + norm)
                    for w in bags[q] if w in bag)
            if s and d != q:
                scores.append(s)
        own = [r.score for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        assert np.allclose(own, sorted(scores)[::-1][:5], rtol=1e-5)


def test_toxic_words_are_found_in_held_out_texts(prose):
    # Made-up insults, marked by their first letters, are put into every third text.
    rng, texts, toxic = random.Random(2), [], []
    for i, (_, text) in enumerate(prose * 2):
        parts = text.split()
        if i % 3 == 0:
            parts[rng.randrange(80)] = f"grumpf{rng.choice('abcdefgh')}."
        texts.append(" ".join(parts))
        toxic.append(int(i % 3 == 0))
    model = toxicity.train(texts[:180], np.array(toxic[:180]))
    own = toxicity.Words(model.weights)
    for text, label in zip(texts[180:], toxic[180:]):
        ids = own(text)
        ahead, behind = toxicity.forward_backward(np.array(own.scores)[ids], *toxicity.chains(np.array(own.ends)[ids]), model.edges)
        marginals = toxicity.sigmoid(ahead + behind)
        assert [w for w, p in zip(text.split(), marginals) if p >= 0.5] == [w for w in text.split() if w.startswith("grumpf")]
        assert (toxicity.sigmoid(toxicity.summary(marginals) @ model.scale) >= 0.5) == bool(label)


def test_all_near_fingerprints_are_found(spark, prose):
    rng = random.Random(4)
    prints = [simhash.simhash(t) for _, t in prose[:20]]
    for p in prints[:10]:
        bits = int.from_bytes(p, "big")
        for flips in (1, 4, 5, 6):
            prints.append((bits ^ sum(1 << b for b in rng.sample(range(128), flips))).to_bytes(16, "big"))
    prints += [None, prints[0]]
    table = spark.createDataFrame([(bytearray(p) if p else None,) for p in prints], "fingerprint binary")
    expected = {(a, b) for a, b in combinations(sorted({p for p in prints if p}), 2)
                if (int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_count() <= 5}
    assert {(bytes(r.a), bytes(r.b)) for r in simhash.near_pairs(table, 5).collect()} == expected


@pytest.mark.parametrize("block", [5, 2048])
def test_near_classes_connect_all_near_fingerprints(spark, prose, monkeypatch, block):
    monkeypatch.setattr(simhash, "PRINTS_AT_ONCE", block)
    rng = random.Random(4)
    prints = [simhash.simhash(t) for _, t in prose[:12]]
    for p in prints[:6] * 2:  # chains of near copies, each a few bits from the one before
        for flips in (2, 6, 7, 5, 3):
            p = (int.from_bytes(p, "big") ^ sum(1 << b for b in rng.sample(range(128), flips))).to_bytes(16, "big")
            prints.append(p)
    # Many near copies of one text, which all differ.
    prints += [(int.from_bytes(prints[0], "big") ^ 1 << b).to_bytes(16, "big") for b in range(40)] + [prints[1], bytes(16), bytes(16)]
    classes = list(range(len(prints)))
    for i, j in combinations(range(len(prints)), 2):
        if (int.from_bytes(prints[i], "big") ^ int.from_bytes(prints[j], "big")).bit_count() <= 6 and classes[i] != classes[j]:
            old, new = max(classes[i], classes[j]), min(classes[i], classes[j])
            classes = [new if c == old else c for c in classes]
    table = spark.createDataFrame([(i, bytearray(p)) for i, p in enumerate(prints)] + [(900, None), (None, bytearray(prints[3]))],
                                  "doc_id long, fingerprint binary")
    found = simhash.near_classes(table).collect()
    assert {bytes(r.fingerprint): r.class_id for r in found} == dict(zip(prints, classes)) and len(found) == len(set(prints))


def test_class_model_is_a_distribution_and_beats_word_counts(spark, prose):
    table = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(prose)] + [(900, None), (901, "")], "doc_id long, text string")
    model = class_model.fit(table.where("doc_id % 5 > 0"))
    assert np.allclose((10 ** model.moves).sum(1), 1)
    rows = class_model.score(model, table.where("doc_id % 5 = 0")).collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id == 900} == {1}


def test_all_common_words_choose_their_class(spark):
    # Made-up words of two kinds that alternate and all end alike.
    rng = random.Random(3)
    kinds = [[f"{k}{i}end" for i in range(700)] for k in "nv"]
    texts = [(" ".join(rng.choice(kinds[j % 2]) for j in range(400)),) for _ in range(100)]
    model = class_model.fit(spark.createDataFrame(texts, "text string"))
    first, second = (set(model.classes[model.lexicon.look_up([w.encode() for w in own])[1]].tolist()) for own in kinds)
    assert not first & second


@pytest.mark.parametrize("sent", [5, 60_000])
def test_word_count_scores_follow_their_formula_also_for_repeated_ids(spark, prose, monkeypatch, sent):
    monkeypatch.setattr(class_model, "SENT_WORDS", sent)
    texts = [t for _, t in prose] + ODD
    ids = [None if i % 7 == 0 else i // 2 for i in range(len(texts))]
    table = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    learned = texts[::3]
    model = class_model.fit(spark.createDataFrame([(t,) for t in learned], "text string"))
    counts = Counter(w for t in learned for w in [*words(t), b"\n"])
    total = sum(counts.values())
    expected = []
    for key, text in zip(ids, texts):
        n = [counts[w] for w in [*words(text), b"\n"]]
        expected.append((key or -1, len(n), sum(c > 0 for c in n), sum(math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1))) for c in n)))
    found = [(r.doc_id or -1, r.n_tokens, r.n_known, r.base_score) for r in class_model.score(model, table).collect()]
    for a, b in zip(sorted(found), sorted(expected), strict=True):
        assert a[:3] == b[:3] and math.isclose(a[3], b[3], rel_tol=1e-9)


def test_quality_keeps_good_texts(spark, prose):
    # Made-up junk: each word of a text followed by symbols.
    texts = [t if i % 2 else " ".join(f"{w}###" for w in t.split()) for i, (_, t) in enumerate(prose)] + ODD
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(prose)) if i % 3], "doc_id long, quality int")
    found = quality.classify(docs(spark, texts), labels).collect()
    assert len(found) == len(texts)
    assert all(r.keep == bool(r.doc_id % 2) for r in found if r.doc_id < len(prose))


def test_scores_follow_the_label_ratio_of_the_table(spark, prose):
    # 360 good and 40 bad documents that look the same, learned from about 40 of each.
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 10 > 0).cast("int").alias("quality"))
    same = spark.range(400).selectExpr("id doc_id", "'one two' text", "'en' lang", "'src' source", "7 n_chars")
    found = quality.score(quality.fit(same, labels, most=40), same).first()
    assert all(abs(score - 0.9) < 0.05 for score in (found.text_score, found.metadata_score, found.score))
    # A made-up insult in 30 toxic texts, and in one clean text that stands for ten.
    texts = [f"{t} grumpf." if i < 31 else t for i, (_, t) in enumerate(prose[:60])]
    toxic = np.array([1] * 30 + [0] * 30)
    scores = []
    for counts in (np.ones(60), np.where(toxic, 1.0, 10.0)):
        model = toxicity.train(texts, toxic, counts)
        table = spark.createDataFrame([(texts[0],)], "text string")
        scores.append(table.select(toxicity.score(model, table)("text").alias("f")).first().f.score)
    assert scores[0] > 0.9 and abs(scores[1] - 0.75) < 0.1


def test_empty_tables_give_empty_results(spark):
    none = docs(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for made in (packing.pack(none, path("word_bpe_49k.json"), 2), ngram_join.near_duplicate_components(none),
                 none.select(language.identify(language.fit(none), none)("text")), urls.judge(pages, [("block", "net/")]),
                 search.top_k(none, none), none.select(toxicity.score(toxicity.fit(none, labels), none)("text")),
                 class_model.score(class_model.fit(none), none), quality.classify(none, labels),
                 simhash.near_pairs(none.select(simhash.fingerprint("text").alias("fingerprint")))):
        assert made.count() == 0


def test_search_holds_one_part_of_the_queries_at_a_time(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i % 5} v{i % 3} common") for i in range(40)], "doc_id long, text string")
    whole = sorted(search.top_k(docs, docs, 3).collect())
    held, most, broadcast, destroy = set(), [], SparkContext.broadcast, Broadcast.destroy

    def send(context, value):
        sent = broadcast(context, value)
        held.add(id(sent))
        most.append(len(held))
        return sent

    def remove(sent, *args, **kwargs):
        held.discard(id(sent))
        destroy(sent, *args, **kwargs)

    monkeypatch.setattr(SparkContext, "broadcast", send)
    monkeypatch.setattr(Broadcast, "destroy", remove)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 10)
    assert sorted(search.top_k(docs, docs, 3).collect()) == whole
    assert most == [1, 1, 1, 1] and not held
