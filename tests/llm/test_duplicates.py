"""Near-duplicates, repeated lines and benchmark leaks against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from quillstack.llm import decontaminate, line_dedup, simhash
from quillstack.plans.inputs import read_table

WORDS = [f"w{i}" for i in range(300)]


def _docs(spark, rows):
    """Documents with other columns whose names the operators use themselves."""
    schema = "doc_id long, text string, fp string, copy string, cuts string, removed_lines string"
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in rows], schema)


def _fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, linked):
    low = dict(nodes)
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "É two"), (6, "é two"), (7, "x y z")]
    for _ in range(60):
        words = rng.choices(WORDS, k=rng.randint(3, 400))
        for _ in range(rng.randint(1, 5)):
            rows.append((len(rows), " ".join(words)))
            words[rng.randrange(len(words))] = rng.choice(WORDS)
    rows.append(rows[20])
    prints = {i: _fingerprint(t) for i, t in rows}
    linked = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert len(linked) > 50
    low = _components({i: i for i in prints}, linked)
    found = simhash.near_duplicate_groups(_docs(spark, rows)).collect()
    assert sorted((r.doc_id, r.fp % (1 << 64), r.component_id) for r in found) == sorted(
        (i, prints[i], low[i]) for i, _ in rows)


def test_trie_links_dense_and_distant_values():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 4), dtype=np.uint64)
    values = np.unique(base[rng.integers(0, 12, 400)] ^ np.bitwise_or.reduce(flips, axis=1))
    root = simhash.trie_links(np.zeros(len(values), np.int64), values)
    linked = [(i, j) for i, j in combinations(range(len(values)), 2)
              if int(values[i] ^ values[j]).bit_count() <= 3]
    low = _components({i: i for i in range(len(values))}, linked)
    assert [low[i] for i in range(len(values))] == root.tolist()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001)], "a long, b long")
    found = {r.node: r.root for r in simhash.components(links).collect()}
    assert len(found) == 303
    assert len({found[i] for i in range(301)}) == 1 and found[1000] == found[1001] != found[0]


def _cut(rows, min_words):
    """Delete every run of lines with enough words that starts at an earlier position too, as far as it goes."""
    seen, places = set(), []
    for doc, text in sorted({r for r in rows if r[0] is not None and r[1] is not None}):
        lines = [(n, line.strip(" ")) for n, line in enumerate(text.split("\n")) if line.strip(" ")]
        for i in range(len(lines)):
            words, run, end = 0, 0, None
            for n, line in lines[i:]:
                words += len(re.split(" +", line))
                run = hash((run, line))
                if words >= min_words:
                    end = n if run in seen else end
                    seen.add(run)
            if end is not None:
                places.append((doc, lines[i][0], end))
    out = []
    for doc, text in rows:
        gone = {n for d, a, b in places if d == doc for n in range(a, b + 1)}
        filled = [n for n, line in enumerate((text or "").split("\n")) if line.strip(" ")]
        for before, after in zip(filled, filled[1:]):
            if before in gone and after in gone:  # blank lines between them go too
                gone |= set(range(before, after))
        lines = None if text is None else [line for n, line in enumerate(text.split("\n")) if n not in gone]
        out.append((doc, None if lines is None else "\n".join(lines), len(gone)))
    return out


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(5)
    pool = [" ".join(rng.choices(WORDS, k=rng.randint(1, 6))) for _ in range(40)]
    passages = [[rng.choice(pool) for _ in range(rng.randint(3, 40))] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "same\n" * 30), (4, "same\n" * 30), (None, "same\n" * 30)]
    for _ in range(80):
        lines = []
        for _ in range(rng.randint(1, 4)):
            lines += rng.choice(passages) if rng.random() < 0.7 else [rng.choice(pool) for _ in range(5)]
            lines += rng.choice([[], [""], [f"only {len(rows)} here"]])
        rows.append((len(rows), "\n".join(lines)))
    rows.append(rows[30])
    found = line_dedup.remove_repeated_lines(_docs(spark, rows), min_words=12)
    expected = _cut(rows, 12)
    assert sum(n > 0 for *_, n in expected) > 40
    assert sorted(((r.doc_id, r.text, r.removed_lines) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_a_repeated_run_goes_to_its_last_line(spark):
    run = "\n".join(" ".join(WORDS[at:at + n]) for at, n in ((0, 30), (30, 30), (60, 5)))
    found = line_dedup.remove_repeated_lines(_docs(spark, [(1, run), (2, f"{run}\nmore")])).collect()
    assert sorted((r.doc_id, r.text, r.removed_lines) for r in found) == [(1, run, 0), (2, "more", 3)]


def test_words_between_tabs_count(spark):
    table = "\t" + "\t".join(WORDS[:60]) + "\r"
    found = line_dedup.remove_repeated_lines(_docs(spark, [(1, table), (2, f"{table}\n\t\nmore")])).collect()
    assert sorted((r.doc_id, r.text, r.removed_lines) for r in found) == [(1, table, 0), (2, "\t\nmore", 1)]


def test_nothing_repeats(spark):
    for rows in ([], [(1, "a b c")], [(1, None), (2, "")]):
        found = line_dedup.remove_repeated_lines(_docs(spark, rows)).collect()
        assert sorted((r.doc_id, r.text) for r in found) == rows


def test_leaks_match_a_scan_of_all_items(spark):
    rng = random.Random(7)
    items = [(i, ". ".join(" ".join(rng.choices(WORDS, k=rng.randint(4, 20))).capitalize() for _ in range(1 + i % 3)) + ".")
             for i in range(60)] + [(60, None), (61, ""), (62, "w1"), (5, "W7 w9 w11 w13 w15 w17")]
    rows = [(0, None), (1, ""), (2, "w1")]
    for i in range(150):
        words = rng.choices(WORDS, k=rng.randint(0, 300))
        for _ in range(i % 3):
            words.insert(rng.randint(0, len(words)), (rng.choice(items)[1] or "").upper())
        rows.append((len(rows), " ".join(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def plain(text):
        return f" {' '.join(re.findall(r'[a-z0-9]+', (text or '').lower()))} "

    expected = {(d, i) for d, t in rows for i, item in items if plain(item).strip() and plain(item) in plain(t)}
    for chars in (10_000_000, 1000):  # in one pass and in several
        found = decontaminate.find_leaks(_docs(spark, rows), benchmark, chars).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected
        kept = decontaminate.drop_leaks(_docs(spark, rows), benchmark, chars).collect()
        assert sorted(r.doc_id for r in kept) == sorted({d for d, _ in rows} - {d for d, _ in expected})
    assert decontaminate.find_leaks(_docs(spark, rows), benchmark.limit(0)).count() == 0


def test_a_passage_of_common_words_is_no_leak():
    index = decontaminate.ItemIndex([(1, "The cat sat on the warm mat. It was very happy there."),
                                     (2, "The dog sat on the cold floor. It was very sad there.")])
    assert [leak.item_id for leak in index.leaks("so the cat sat on the warm mat it was very happy there again")] == [1]
    assert index.leaks("It was very happy there. On the mat sat the cat, the warm cat.") == []
    assert index.leaks("The cat sat on the warm mat. Nobody knows how it was.") == []  # the answer is not there


def test_one_changed_word_does_not_hide_an_item():
    text = "The cat sat on the warm mat all day and watched the rain run down the old window. It was very happy there."
    near = text.replace("happy", "sad")
    assert [leak.item_id for leak in decontaminate.ItemIndex([(1, text), (2, "Another item.")]).leaks(near)] == [1]
    question, answer = text.split(". ")  # an answer of its own has to be there too
    index = decontaminate.ItemIndex([(1, question, answer), (2, "Another item.", None)])
    assert index.leaks(near) == []
    assert [leak.item_id for leak in index.leaks(f"{text} another item")] == [1, 2]


def test_edited_items_are_found(spark, tiny):
    """Nine of ten items are found with one or two changed words, and none in texts of the same words."""
    items = [(r.item_id, r.text) for r in read_table(spark, tiny, "benchmark").collect()]
    texts = [r.text for r in read_table(spark, tiny, "documents").where("text is not null").limit(200).collect()]
    words = " ".join(texts).split()
    index, rng = decontaminate.ItemIndex(items), random.Random(8)
    for changes in (1, 2):
        found = 0
        for item_id, text in items * 5:
            edited = text.split()
            for at in rng.sample(range(len(edited)), changes):
                edited[at] = rng.choice(words)
            around = rng.choices(words, k=60)
            found += item_id in [leak.item_id for leak in index.leaks(" ".join(around[:30] + edited + around[30:]))]
        assert found >= 0.9 * 5 * len(items)
    assert not any(index.leaks(" ".join(rng.choices(words, k=2000))) for _ in range(50))
