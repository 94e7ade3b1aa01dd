"""Operators on documents, on small made-up rows: nulls, blanks, repeats, long texts and clashing column names."""

import random
import re
import string
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from txnscope.llm.exact_dedup import drop_copies, group_copies
from txnscope.llm.quality_classifier import classify_quality, keep_good, labelled_sample, training_sample
from txnscope.llm.quality_rules import score_quality
from txnscope.llm.secret_scan import find_secrets, random_stretches, scan_secrets
from txnscope.llm.simhash_dedup import DENSE_KEY, drop_near_copies, group_near_copies, similar_fingerprints, simhash
from txnscope.llm.source_mixing import mix_documents, plan_mix, source_targets

SCHEMA = "doc_id long, text string, source string, size long, row string, n_words string"
PROSE = "The river was high and the town lay quiet in the rain. He had not slept for days, but the work was done."


def documents(spark, rows):
    """Rows of (doc_id, text, source); the other columns clash with names that operators use."""
    return spark.createDataFrame([(i, t, s, 1, "row", "words") for i, t, s in rows], SCHEMA)


def odd_rows():
    rng = random.Random(7)
    words = ["alpha", "beta", "Gamma", "die", "ño", "x", "the"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(40)]
    return [
        (1, None, "a"), (2, "", None), (3, " \n\t ", "a"), (4, "one two", "b"), (5, "one  two", "b"), (6, "onetwo ", None), (6, "onetwo ", None),
        (None, "no id", "a"), (7, "a b c a b c a b c", "a"), (8, "line\nline\n\n line\nline", "a"), (9, "long text " * 30_000, "b"),
        *[(100 + k, text, "c") for k, text in enumerate(made + made[:9])],
    ]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_text_measures_equal_their_definition(spark):
    rows = odd_rows()
    found = score_quality(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    texts = {i: t for i, t, _ in rows}
    for r in found:
        words = words_of(texts[r.doc_id])
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1 for j in range(3)}
        lines = [line for line in (texts[r.doc_id] or "").split("\n") if words_of(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert 0 <= r.good_probability <= 1


def test_quality_separates_prose_from_junk(spark):
    rng = random.Random(3)
    # Made-up prose: function words and many different others.
    other = lambda: "".join(rng.choices("aeioulnrst", k=rng.randint(5, 8)))
    sentence = lambda: " ".join(rng.choice(["the", "of", "and"]) if k % 3 == 0 else other() for k in range(12)) + "."
    good = [(k, " ".join(sentence() for _ in range(8)), "a") for k in range(60)]
    junk = [(k, " ".join(f"zzkrwvq{rng.randint(0, 99)}%%% |" for _ in range(60)), "a") for k in range(100, 115)]
    docs = documents(spark, good + junk)
    by_rules = {r.doc_id: r.good for r in score_quality(docs).collect()}
    by_classifier = {r.doc_id: r.kept for r in classify_quality(docs).collect()}
    expected = {k: k < 100 for k, *_ in good + junk}
    assert by_rules == expected
    assert by_classifier == expected
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, *_ in good}


def test_copies_do_not_flood_the_training_sample(spark):
    docs = documents(spark, [(k, "many copies" if k < 2000 else f"text {k}", "a") for k in range(2020)])
    texts = [r.text for r in training_sample(docs, "text", 3000).collect()]
    assert len(texts) == len(set(texts)) == 21


def test_sampled_texts_are_labelled_as_among_all(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(PROSE.split(), k=rng.randint(20, 90))) + "." for _ in range(300)] + [f"# {k} $ |" * 20 for k in range(100)]
    docs = documents(spark, [(k, text, "a") for k, text in enumerate(texts)])
    among_all = {round(r.good_probability, 9) for r in score_quality(docs).collect()}
    sampled = [round(r.good_probability, 9) for r in labelled_sample(docs, "text", 40).collect()]
    assert 10 < len(sampled) < 100
    assert among_all.issuperset(sampled)


def test_equal_texts_keep_the_longest_then_the_smallest_id(spark):
    rows = odd_rows() + [(1000 + k, "many copies", "a") for k in range(500)]
    found = group_copies(documents(spark, rows)).collect()
    groups = {}
    for i, text, _ in rows:
        groups.setdefault("".join(words_of(text)), []).append((-len(text or ""), i is None, i or 0))
    assert len(found) == len(rows)
    assert sum(r.kept for r in found) == len(groups)
    texts = {i: "".join(words_of(t)) for i, t, _ in rows}
    for r in found:
        group = groups[texts[r.doc_id]]
        _, no_id, best = min(group)
        assert (r.keep_id, r.group_size) == (None if no_id else best, len(group))
    dropped = drop_copies(documents(spark, rows))
    assert dropped.columns == SCHEMA.replace(",", "").split()[::2]
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in dropped.collect()) == sorted(min(g)[1:] for g in groups.values())


def test_fingerprints_and_groups_equal_brute_force(spark):
    base = [f"w{k}" for k in range(400)]
    near = [(k, " ".join(base[:200] + [f"new{k}"] + base[200:]), "a") for k in range(2000, 2040)]
    rows = odd_rows() + near
    found = group_near_copies(documents(spark, rows)).collect()
    for text in ("A b C d", "one two", "", None):
        words = words_of((text or "").lower())
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash(None if text is None else text.encode(), 3) % 2**64 == expected
    assert component_of_all([r.fp for r in found]) == component_of_all_by([(r.fp, r.component_id) for r in found])
    kept = drop_near_copies(documents(spark, rows)).collect()
    assert {r.component_id for r in found} - {None} == {r.doc_id for r in kept} - {None}


def test_near_copies_go_whatever_the_other_columns_are_called(spark):
    names = {"source": "gone_id", "size": "gone_text", "row": "component_id", "n_words": "fp"}
    docs = documents(spark, [(1, PROSE, "a"), (2, PROSE, "a"), (3, "quite another text", "b")]).withColumnsRenamed(names)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def component_of_all(prints):
    """Sets of fingerprints linked at 2 bits or fewer, by comparing each pair."""
    left, out = set(prints), set()
    while left:
        group, edge = set(), {left.pop()}
        while edge:
            group |= edge
            edge = {y for y in left if any(((x ^ y) % 2**64).bit_count() <= 2 for x in edge)}
            left -= edge
        out.add(frozenset(group))
    return out


def component_of_all_by(named):
    groups = {}
    for fp, name in named:
        groups.setdefault(name, set()).add(fp)
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("distance", [1, 2])
def test_crowded_keys_link_the_same_groups(spark, distance):
    """Far more fingerprints under one key than are compared pairwise."""
    rng = random.Random(distance)
    prints = {rng.getrandbits(22) & 0x2FFFF for _ in range(6 * DENSE_KEY)} | {rng.getrandbits(63) for _ in range(50)}
    links = similar_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"), distance).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= 2 for a, b in links)
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    for a in prints:
        for bit in range(63):
            if (b := a ^ (1 << bit)) in parent:
                assert root(a) == root(b)


def shared_out(sizes, weights, share, max_rate):
    """Targets by their definition: fill up what is above its limit, share out the rest again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), set(names), {}
    while open_:
        per_weight = left / sum(weight[name] for name in open_)
        full = {name for name in open_ if weight[name] * per_weight > max_rate * sizes[name]}
        if not full:
            return targets | {name: weight[name] * per_weight for name in open_}
        targets |= {name: max_rate * sizes[name] for name in full}
        left -= sum(targets[name] for name in full)
        open_ -= full
    return targets


def test_targets_share_out_what_full_sources_leave(spark):
    rng = random.Random(3)
    cases = [({"b": 100, "a": 10, None: 100}, 1.5), ({"a": 0}, 1.5), ({"a": 5, "b": 7}, 3.0), ({"a": 4, "b": 4, "ä": 0}, 2.0)]
    cases += [({chr(97 + k): rng.choice([0, 1, 10, rng.randint(1, 10_000)]) for k in range(rng.randint(2, 20))}, 1.5) for _ in range(3)]
    for sizes, share in cases:
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in source_targets(table, (5, 2, 1), share, 2.0).collect()}
        assert found == pytest.approx(shared_out(sizes, [5, 2, 1], share, 2.0)), sizes
    assert shared_out(cases[0][0], [5, 2, 1], 1.5, 2.0) == {"a": 20, "b": pytest.approx(295 * 2 / 3), None: pytest.approx(295 / 3)}


def test_each_document_is_drawn_by_its_own_id(spark):
    docs = documents(spark, [(k, "word " * 10, "abc"[k % 3]) for k in range(6000)])
    plan = {r.doc_id: r for r in plan_mix(docs).collect()}
    for source, rate in ((1, 5 / 3), (2, 5 / 6)):
        assert plan[source].target / plan[source].source_size == pytest.approx(rate)
        for start in range(0, 6000, 1500):  # every stretch of the source gets about its share
            copies = [plan[k].copies for k in range(start + source, start + 1500, 3)]
            assert sum(copies) / len(copies) == pytest.approx(rate, abs=0.1)
    backwards = docs.orderBy(F.desc("doc_id")).repartition(3)
    assert {r.doc_id: r for r in plan_mix(backwards).collect()} == plan


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(5)
    rows = odd_rows()[:10] + [(k, "word " * rng.randint(0, 60), rng.choice("aab") if k % 3 else "c") for k in range(10, 6000)]
    docs = documents(spark, rows)
    plan = plan_mix(docs).collect()
    assert Counter(plan) == Counter(plan_mix(docs).collect())
    taken, target, longest = Counter(), {}, Counter()
    for r in plan:
        assert 0 <= r.copies <= 2
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        longest[r.source] = max(longest[r.source], r["size"])
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) <= max(0.02 * wanted, longest[source])
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in plan)


def test_secrets_by_shape_and_by_entropy(spark):
    # All credentials here are made up for the test.
    random_key = "q8Zr2LmX0vTf5KcW9hBn3PyD"
    text = f"é password = \"hunter22\" token=abc AKIA{'B7' * 8} {'0a' * 12} {random_key} 123e4567-e89b-12d3-a456-426614174000"
    found = {r.doc_id: r.secrets for r in scan_secrets(documents(spark, [(1, text, "a"), (2, None, "a"), (3, PROSE * 50, "a")])).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[1]] == [
        ("assign", 'password = "hunter22'), ("access", "AKIA" + "B7" * 8), ("hex", "0a" * 12), ("entropy", random_key)]
    assert found[2] == found[3] == []
    assert random_stretches("ab" * 30, 1.1) == []
    assert random_stretches("abcdefghijklmnopqrst", 4.0) == [(0, 20)]


def test_short_random_keys_are_found_and_words_are_not():
    rng = random.Random(3)
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    for letters in (lower + digits, upper + digits, lower + upper + digits, lower + upper, lower):
        for length, least in ((20, 0.97), (24, 0.985)):
            # Random strings made up for the test, no real keys.
            keys = ["".join(rng.choices(letters, k=length)) for _ in range(2000)]
            assert sum(any(kind == "entropy" for kind, *_ in find_secrets(key)) for key in keys) >= least * len(keys), (letters, length)
    words = sorted({word.lower() for word in re.findall(r"[A-Za-z]+", PROSE)} | set("internal station quality general benutzer geschwindigkeit configuracion bibliotheque".split()))
    for length in (20, 24):
        for join in (str.lower, str.title, lambda word: f"{word}_", lambda word: f"{word.title()}-"):
            names = ["".join(join(word) for word in rng.choices(words, k=12))[:length] for _ in range(500)]
            assert sum(bool(find_secrets(name)) for name in names) <= 0.02 * len(names), length


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [])
    for operator in (score_quality, classify_quality, keep_good, group_copies, drop_copies, group_near_copies, drop_near_copies, plan_mix, mix_documents, scan_secrets):
        assert operator(docs).count() == 0, operator.__name__
