"""Corpus operators on small made-up rows, against brute force or exact round trips."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from fleetlake.llm import byte_bpe, decontamination, katz, near_duplicates, nearest_vectors, pseudonyms, quality
from fleetlake.llm import repeated_passages, token_counts
from fleetlake.llm.host_reputation import Rule, judge_pages
from fleetlake.llm.vocabulary import SPLIT_PATTERN, rank_file, read_ranks

ODD_TEXTS = [None, "", " \n ", "one", "\U0001f642 é 日本語、", "a" * 5000, "x y " * 3000]
DRAW = np.random.default_rng(4)
WORDS = [f"w{i}" for i in range(300)]


def prose(n):
    return " ".join(DRAW.choice(WORDS, n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Odd texts, a group of copies, near copies and a shared passage, with columns whose names clash."""
    base, passage = prose(120), prose(80)
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(base.split())) for k in (3, 60, 110)]
    texts = [*ODD_TEXTS, base, base, base, *near, prose(50) + " " + passage, prose(70) + " " + passage + " " + prose(9), prose(90)]
    rows = [(i, t, "s", 7, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, copies int, score double")


def texts_of(df):
    return {r.doc_id: r.text or "" for r in df.collect()}


def shingles(text):
    words = [w for w in re.split(r"[\x00-/:-@\[-`{-\x7f]+", text.lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_host_rules_and_reputation(spark):
    urls = ["http://A.Example.NET/en/1", "http://a.example.net/de/1", "http://x.org/fr/", None, "no scheme", "http://bad.com?q",
            "http://bad.com/a", "http://good.com/a#b", "http://good.com:80/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("http://bad.com/", 0)] * 60 + [("http://good.com/", 1)] * 60 + [(None, 1), ("http://x/", None)],
                                     "url string, good int")
    rules = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("org", "/fr/", "allow")]
    got = {r.page_id: r for r in judge_pages(pages, outcomes, rules).collect()}
    assert len(got) == len(urls)
    assert [(got[i].rule, got[i].verdict) for i in range(3)] == [("example.net/en/", "allow"), ("net/", "block"), ("org/fr/", "allow")]
    assert (got[0].host, got[0].path, got[3].host, got[5].path) == ("a.example.net", "/en/1", "", "")
    assert [got[i].verdict for i in (5, 6, 7)] == ["block", "block", "allow"]
    assert judge_pages(pages.limit(0), outcomes.limit(0), rules).count() == 0


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # Invented numbers, addresses and a made-up token.
    values = ["4111 1111 1111 1111", "1985-02-28", "31/12/1999", "10.0.0.1", "+1 (555) 555-0100", "a.b@c.example", "f" * 39 + "0"]
    left = ["4111111111111112", "30.02.2001", "2001-13-01", "version 1.2", "12345"]
    df = spark.createDataFrame([(1, " ".join(values) + "."), (2, "x " + " y ".join(values)), (3, " ".join(left)), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymize(df, "k").collect()}
    assert not any(v in got[1] for v in values)
    assert got[2] == "x " + " y ".join(re.fullmatch(" ".join(f"({p})" for p in (
        r"\d{4} \d{4} \d{4} \d{4}", r"\d{4}-\d\d-\d\d", r"\d\d/\d\d/\d{4}", r"[\d.]+", r"\+1 \(\d{3}\) \d{3}-\d{4}", r"\S+@\S+", "[0-9a-f]{40}")) + r"\.", got[1]).groups())
    assert (got[3], got[4], got[5]) == (" ".join(left), None, "")


def test_national_numbers_short_dates_and_ibans(spark):
    # Invented phone numbers and dates; the IBANs are the published examples.
    forms = {"212-555-0142": r"2\d\d-5\d\d-\d{4}", "1 212 555 0142": r"1 2\d\d 5\d\d \d{4}", "06 12 34 56 78": r"06( \d\d){4}",
             "020 7946 0958": r"02\d \d{4} \d{4}", "07700 900123": r"07\d{3} \d{6}", "3/14/1985": r"\d\d?/\d\d?/\d{4}", "1.2.2003": r"\d\d?\.\d\d?\.\d{4}",
             "1985-3-4": r"\d{4}-\d\d?-\d\d?", "14-03-1985": r"\d\d-\d\d-\d{4}", "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
             "BE68 5390 0754 7034": r"BE\d\d( \d{4}){3}", "GB29NWBK60161331926819": r"GB\d\dNWBK\d{14}"}
    stay = ["DE88 3704 0044 0532 0130 00", "112-555-0142", "212-555-0142-7", "01 02 03 04 05 06 07", "31/2/2001", "3/14", "1.2.3", "212 555", "10-20-30"]
    rows = [(i, f"on {v} AND more") for i, v in enumerate([*forms, *stay])]
    got = [r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    for (value, form), text in zip(forms.items(), got):
        assert re.fullmatch(f"on {form} AND more", text) and value not in text, (value, text)
    assert got[len(forms):] == [text for _, text in rows[len(forms):]]
    for text in got[len(forms) - 3:len(forms)]:
        iban = text[3:-9].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_dates_are_permuted(spark):
    days = spark.sql("SELECT id AS doc_id, cast(date_add(DATE'1900-01-01', cast(id AS int)) AS string) AS text FROM range(0, 73049, 7)")
    got = pseudonyms.pseudonymize(days, "k")
    assert got.select("text").distinct().count() == days.count()
    assert got.where("text BETWEEN '1900-01-01' AND '2099-12-31'").count() == days.count()


def test_written_dates_and_social_numbers_stay_valid_and_different(spark):
    every = spark.sql("SELECT id AS doc_id, date_add(DATE'1900-01-01', cast(id AS int)) AS day FROM range(0, 73049, 5)")
    for form, days in (("dd/MM/yyyy", every), ("MM/dd/yyyy", every.where("dayofmonth(day) > 12"))):
        got = pseudonyms.pseudonymize(days.withColumn("text", F.date_format("day", form)), "k").select("text", F.try_to_date("text", form).alias("day"))
        assert got.distinct().count() == days.count() and got.where("day IS NULL").count() == 0
    both = days.select(F.date_format("day", "MM/dd/yyyy").alias("text")).union(
        spark.sql("SELECT date_format(date_add(DATE'1900-01-01', cast(id AS int)), 'dd/MM/yyyy') FROM range(0, 73049, 5)"))
    assert pseudonyms.pseudonymize(both, "k").distinct().count() == both.distinct().count()
    # Made-up numbers from the whole range that can be issued.
    numbers = spark.sql("""SELECT format_string('%03d-%02d-%04d', area, 1 + area * 7 % 99, 1 + area * 101 % 9999) AS text
                           FROM (SELECT explode(sequence(1, 899)) AS area) WHERE area <> 666""")
    got = [r.text for r in pseudonyms.pseudonymize(numbers, "k").collect()]
    assert len(set(got)) == 898 and all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", t) for t in got)


def test_bpe_equals_tiktoken_and_decodes(corpus):
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file()), special_tokens={})
    for r in byte_bpe.encode_and_decode(corpus, rank_file()).collect():
        assert np.frombuffer(bytes(r.token_ids), "<u4").tolist() == encoding.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode() and r.start == "s"


def test_section_tokens_add_up_and_rules_differ(spark):
    df = spark.createDataFrame([(1, ["hel", "lo wor", "", None, "ld\n\n", "\nx"]), (2, []), (3, None)], "doc_id long, sections array<string>")
    for rule in token_counts.RULES:
        for r in token_counts.section_token_counts(df, rank_file(), rule).collect():
            assert sum(r.section_tokens) == r.n_tokens and (r.doc_id > 1) == (r.n_tokens == 0)
    ends, sections = np.array([5, 6]), np.array([1, 6])
    assert token_counts.allot(ends, sections, "first").tolist() == [1, 1]
    assert token_counts.allot(ends, sections, "largest").tolist() == [0, 2]


def brute_katz(learn, text):
    """Log probability of ``text``, and how far the words after its contexts are from summing to one."""
    split = lambda t: [w for w in re.split("[ \t-\r]+", (t or "").lower()) if w] + [None]
    one, two = Counter(), Counter()
    for t in learn:
        words = split(t)
        one.update(words), two.update(zip([None, *words], words))
    stay1, stay2 = (katz.discounts(Counter(c.values())) for c in (one, two))
    kept = lambda c, stay: float(katz.discounted(np.array(c), stay))
    total = sum(one.values())
    unknown = 1 - sum(kept(c, stay1) for c in one.values()) / total
    low = lambda w: kept(one[w], stay1) / total if one[w] else unknown
    score = off = 0
    for context, word in zip([None, *split(text)], split(text)):
        after = {w: c for (h, w), c in two.items() if h == context}
        n = sum(after.values())
        weight = (1 - sum(kept(c, stay2) for c in after.values()) / n) / (1 - sum(map(low, after))) if n else 1
        chance = lambda w: kept(after[w], stay2) / n if w in after else weight * low(w)
        score += math.log10(chance(word))
        off = max(off, abs(sum(map(chance, one)) + chance("never seen") - 1))
    return score, off


@pytest.mark.parametrize("part_tokens", [katz.PART_TOKENS, 40])
def test_katz_equals_brute_force_and_sums_to_one(spark, monkeypatch, part_tokens):
    monkeypatch.setattr(katz, "PART_TOKENS", part_tokens)
    monkeypatch.setattr(katz, "PART_BYTES", part_tokens * 6)
    learn = [" ".join(DRAW.choice(WORDS[:12], 9, p=np.arange(12, 0, -1) / 78)) for _ in range(40)]
    others = ["w0 w1 w2", "w0 stranger w3", "", None, "W0\x0bw11"]
    rows = [(i, t, True) for i, t in enumerate(learn)] + [(100 + i, t, False) for i, t in enumerate(others)]
    got = {r.doc_id: r for r in katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    for i, text in [(0, learn[0]), *((100 + i, t) for i, t in enumerate(others))]:
        score, off = brute_katz(learn, text)
        assert got[i].score == pytest.approx(score, rel=1e-6) and off < 1e-9
    for held in (4, 0):
        few = {r.doc_id: r for r in katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), held).collect()}
        assert all(few[i].base_score == pytest.approx(got[i].base_score) and few[i].n_known == got[i].n_known for i in got)
        assert all(few[i].score == pytest.approx(got[i].score, rel=1e-6) for i in got)


def test_near_duplicates_equal_brute_force(corpus):
    sets = {i: shingles(t) for i, t in texts_of(corpus).items()}
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(corpus).collect()}
    assert len(got) == len(sets)
    for i, s in sets.items():
        links = [j for j, o in sets.items() if j != i and s and len(s & o) >= 0.8 * len(s | o)]
        assert got[i].n_links == len(links) and got[i].class_id == min([i, *links])
    kept = near_duplicates.one_of_each(corpus, near_duplicates.near_duplicate_classes(corpus))
    assert kept.count() == len({r.class_id for r in got.values()}) and kept.columns == corpus.columns
    assert near_duplicates.near_duplicate_classes(corpus.limit(0)).count() == 0


def test_recall_out_of_reach_is_an_error():
    assert near_duplicates.prefix_depth(0.8, 0.99) >= 3
    with pytest.raises(ValueError):
        near_duplicates.prefix_depth(0.2, 0.99)


def test_large_groups_are_verified_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 7)
    base = prose(150).split()
    df = spark.createDataFrame([(i, " ".join([*base[:i], f"own{i}", *base[i + 1:]])) for i in range(40)], "doc_id long, text string")
    assert {(r.class_id, r.n_links) for r in near_duplicates.near_duplicate_classes(df).collect()} == {(0, 39)}


def test_repeats_equal_brute_force(corpus):
    texts = {i: t.encode() for i, t in texts_of(corpus).items()}
    seen = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    for r in repeated_passages.without_repeats(corpus).collect():
        text, gone = texts[r.doc_id], np.zeros(len(texts[r.doc_id]) + 1, bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert bytes(r.kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), gone.sum(), (gone[:-1] & ~np.roll(gone, 1)[:-1]).sum())


def test_nearest_vectors_and_odd_rows(spark):
    vectors = DRAW.normal(size=(700, 8)).astype("f4")
    vectors[100:200] = vectors[100]  # many equal vectors: ties go to the smaller id
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0]), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_vectors.nearest_by_inner_product(df, df.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, found in got.items():
        scores = vectors.astype("f8") @ vectors[q].astype("f8")
        hits += len(set(found) & set([i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]))
    assert len(got) == 35 and hits >= 0.9 * 35 * 5
    assert got[100] == [101, 102, 103, 104, 105] or vectors[100] @ vectors[100] < max(vectors @ vectors[100])
    assert nearest_vectors.nearest_by_inner_product(df.limit(0), df).count() == 0


def test_items_are_found_in_long_documents(spark):
    items = [(i, prose(n)) for i, n in enumerate((6, 15, 40, 60))] + [(9, None), (10, "")]
    docs = [(i, prose(9000) + " " + t.upper() + ", " + prose(4000)) for i, t in items[:4]] + [(7, prose(5000)), (8, None), (8, "")]
    got = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(0, 0), (1, 1), (2, 2), (3, 3)]


def test_items_of_few_words_are_found(spark):
    items = [(1, "Photosynthesis converts sunlight"), (2, "incomprehensibilities"), (3, "yes"), (4, "photosynthesis converts nothing")]
    docs = [(1, prose(3000) + " photosynthesis, converts SUNLIGHT. " + prose(50)), (2, "yes incomprehensibilities"), (3, "Yes!"), (4, "photosynthesis converts"),
            (5, "Photosynthesis converts sunlight")]
    got = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(1, 1), (2, 2), (2, 3), (3, 3), (5, 1)]


def test_quality_is_learned_and_odd_texts_are_scored(spark, corpus):
    good, bad = [prose(200) for _ in range(60)], [prose(200).upper().replace(" ", "!! ") for _ in range(60)]
    df = spark.createDataFrame([(i, t, int(i < 60)) for i, t in enumerate(good + bad)], "doc_id long, text string, label int")
    model = quality.train(df.drop("label"), df.where("doc_id % 3 > 0").select("doc_id", "label"))
    held_out = quality.score_quality(df.where("doc_id % 3 = 0"), model).collect()
    assert all((r.score > 0.5) == (r.label == 1) for r in held_out)
    odd = quality.score_quality(corpus, model)
    assert odd.where("score BETWEEN 0 AND 1").count() == corpus.count() and set(odd.columns) == set(corpus.columns)
    assert quality.train(df.drop("label"), df.select("doc_id", F.lit(None).cast("int").alias("label"))) is None
