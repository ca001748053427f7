"""Corpus operators on small made-up texts, odd rows included, against brute force."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrocast.llm import (contamination, language, licenses, near_duplicates, packing, page_text, quality_model,
                           quality_rules, repeated_lines, sequence_model)

SCHEMA = "doc_id long, text string, lang string, doc string, row string, copy string"


def documents(spark, rows):
    """Documents with extra columns named like ones the operators use."""
    return spark.createDataFrame([(i, t, "en", "d", "r", "c") for i, t in rows], SCHEMA)


def prose(seed, n, vocabulary=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    text = " ".join(prose(1, 120))
    return documents(spark, [(1, text), (1, text), (2, None), (3, ""), (None, "a b"), (4, " \n\t"), (5, text + " end"), (6, "x " * 30_000)])


def test_near_duplicates_equal_brute_force(spark):
    rows = []
    for group in range(12):
        base = prose(group, 40 + 25 * group)
        for copy in range(6):
            words = list(base)
            for k in random.Random(copy).sample(range(len(words)), copy * len(words) // 90):
                words[k] = f"edit{copy}-{k}"
            rows.append((len(rows), " ".join(words)))
    rows += [(len(rows), "two words"), (len(rows) + 1, "Two words"), (len(rows) + 2, ""), (len(rows) + 3, None)]
    sets = {i: {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for i, t in rows}
    root = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    for region_sets in (3000, 3):  # the second splits every group into blocks
        found = near_duplicates.groups(documents(spark, rows), 3, 90, region_sets).collect()
        assert {r.doc_id: (r.n_shingles, r.component) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_one_document_of_each_group_stays(odd):
    kept = near_duplicates.one_of_each(odd)
    assert kept.columns == odd.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 2, 3, None, 4, 6])


def test_near_copies_without_an_id_are_linked(spark):
    text = " ".join(prose(4, 200))
    docs = documents(spark, [(None, text), (None, text + " end"), (7, "start " + text), (8, " ".join(prose(5, 200)))])
    assert {r.doc_id: r.component for r in near_duplicates.groups(docs).collect()} == {None: 7, 7: 7, 8: 8}
    assert Counter(r.doc_id for r in near_duplicates.one_of_each(docs).collect()) == Counter([None, 8])


def test_later_copies_of_long_passages_go(spark, odd):
    passage = "\n".join(" ".join(prose(s, 20)) for s in range(3))
    own = lambda s: " ".join(prose(s + 50, 30))
    docs = documents(spark, [(1, f"{own(1)}\n{passage}\nbye"), (2, f"{own(2)}\n\n{passage}\n{own(3)}"), (3, passage.split("\n")[0])])
    kept = {r.doc_id: r.text for r in repeated_lines.remove_repeated_passages(docs).collect()}
    assert kept == {1: f"{own(1)}\n{passage}\nbye", 2: f"{own(2)}\n\n{own(3)}", 3: passage.split("\n")[0]}
    assert repeated_lines.remove_repeated_passages(odd).count() == odd.count()


@pytest.mark.parametrize("least", [0.8, 0.9])
def test_part_keys_join_similar_sets_and_keep_unrelated_ones_apart(least):
    draw = np.random.default_rng(4)
    parts = near_duplicates.Parts(least)
    strangers = []
    for size in (1, 2, 5, 9, 20, 45, 100, 333, 1000, 2500) * 20:
        elements = np.unique(draw.integers(0, 2**64, size, np.uint64))
        strangers.append(np.unique(parts.keys(elements)))
        lost = draw.integers(0, int(size * (1 - least) / (1 + least)) + 1)  # as many elements are replaced
        other = np.unique(np.concatenate([draw.permutation(elements)[lost:], draw.integers(0, 2**64, lost, np.uint64)]))
        shared = len(np.intersect1d(elements, other))
        assert shared >= least * (len(elements) + len(other) - shared)
        assert len(np.intersect1d(parts.keys(elements), parts.keys(other)))
        fewer = np.sort(draw.permutation(elements)[:math.ceil(least * size)])
        assert len(np.intersect1d(parts.keys(elements), parts.keys(fewer)))
    _, uses = np.unique(np.concatenate(strangers), return_counts=True)
    assert (uses > 1).sum() < 0.001 * len(uses)


@pytest.mark.parametrize("seed", range(3))
def test_every_passage_cut_survives_in_its_first_copy(spark, seed):
    """Overlapping and periodic runs, against brute force over all runs of lines."""
    draw = random.Random(seed)
    lines = [" ".join(prose(s, (5, 20, 30)[s % 3])) for s in range(6)]
    texts = [[lines[1]] * 6, [lines[1]] * 3, *([draw.choice(lines) for _ in range(draw.randrange(1, 9))] for _ in range(14))]
    sizes = {line: len(line.split()) for line in lines}
    places = {}
    for d, text in enumerate(texts):
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                run, words = text[a:b], sum(sizes[x] for x in text[a:b])
                if words >= 50 and (words - sizes[run[0]] < 50 or words - sizes[run[-1]] < 50):
                    places.setdefault(tuple(run), []).append((d, a, b))
    gone, stay = set(), set()
    for (first, *later) in places.values():
        stay |= {(first[0], i) for i in range(*first[1:])} if later else set()
        gone |= {(d, i) for d, a, b in later for i in range(a, b)}
    found = repeated_lines.without_later_copies(documents(spark, [(i, "\n".join(t)) for i, t in enumerate(texts)]))
    kept = {r.row.doc_id: r.text for r in found.collect()}
    assert kept == {d: "\n".join(x for i, x in enumerate(t) if (d, i) not in gone - stay) for d, t in enumerate(texts)}
    assert kept[0] == "\n".join(texts[0][:3]) and kept[1] == ""


def test_benchmark_hits_and_offsets(spark, odd):
    item = " ".join(prose(9, 20))
    items = spark.createDataFrame([(7, item), (8, "Short one!"), (9, None), (None, "zz")], "item_id long, text string")
    text = f"É start, {item.upper().replace(' ', ' - ')}; the short ONE."
    found = contamination.find_items(documents(spark, [(1, text), (2, "nothing")]), items).orderBy("doc_id").collect()
    assert (found[0].n_words, found[0].n_hit, found[0].items) == (25, 22, ["7", "8"])
    assert text[found[0].spans[1].start:found[0].spans[1].end] == "short ONE"
    assert found[1].n_hit == 0
    assert contamination.drop_contaminated(odd, items).count() == odd.count()


def test_benchmark_in_parts_gives_the_hits_of_one_automaton(spark, odd):
    """Against brute force over all windows, and with many small automata."""
    draw = random.Random(8)
    items = [(i, " ".join(draw.choice("abcde") for _ in range(draw.randrange(1, 12)))) for i in range(40)] + [(None, "a b"), (50, "")]
    texts = [" ".join(draw.choice("abcde") for _ in range(draw.randrange(0, 60))) for _ in range(40)]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1]), (99, None)])
    table = spark.createDataFrame(items, "item_id long, text string")
    whole, parts = (Counter(str(r) for r in contamination.find_items(docs, table, window=5, max_chars=m).collect()) for m in (10**6, 60))
    assert whole == parts and whole.total() == 43
    windows = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t in items if (w := t.split())}
    for r in contamination.find_items(docs, table, window=5).where("doc_id < 90").collect():
        words, hit, found = texts[r.doc_id].split(), set(), set()
        for i, keys in windows.items():
            for key in keys:
                for k in range(len(words) - len(key) + 1):
                    if tuple(words[k:k + len(key)]) == key:
                        hit |= set(range(k, k + len(key)))
                        found |= {str(i)} - {"None"}
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(found))
    kept = [Counter(r.doc_id for r in contamination.drop_contaminated(docs, table, 5, m).collect()) for m in (10**6, 60)]
    assert kept[0] == kept[1] and 0 < kept[0].total() < 43
    assert contamination.drop_contaminated(odd, table, max_chars=10).columns == odd.columns


def test_packing_keeps_every_token(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    pieces = packing.pack(odd, path, capacity=256, block_pieces=50).collect()
    plain = packing.Tokenizer.from_file(path)
    total = sum(len(plain.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in odd.collect())
    assert sum(p.length for p in pieces) == total
    assert all((len(p.ids), zlib.crc32(np.array(p.ids, "<u4").tobytes())) == (p.length, p.ids_crc32) for p in pieces)
    by_sequence = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == by_sequence.get(p.sequence_id, 0)
        by_sequence[p.sequence_id] = p.offset + p.length
    assert max(by_sequence.values()) <= 256
    assert packing.pack(odd.limit(0), path).count() == 0


def test_token_ids_are_those_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    plain = packing.Tokenizer.from_file(path)
    # made up for this test: markers inside texts, and capitals before combining marks
    texts = ["One<|endoftext|>Two <|startoftext|>\n\x1c three ", "not a marker: <|EndOfText|>", "H\u0331a J\u030c, T\u0308 E\u0301", "Plain it's", None, ""]
    found = [ids.tolist() for ids in packing.WordEncoder(path).encode(packing.pa.array(texts))]
    assert found == [[*plain.encode(t or "", add_special_tokens=False).ids, packing.CLOSING] for t in texts]


def test_crossover_keeps_the_pieces():
    draw = random.Random(3)
    lengths = [draw.randrange(1, 90) for _ in range(300)]
    a, b = packing.best_fit(lengths, 100), packing.best_fit(sorted(lengths), 100)
    for child in (packing.cross(a, b, 100, draw), packing.mutate(a, 100, draw)):
        assert Counter(n for g in child for n in g) == Counter(lengths)
        assert max(map(sum, child)) <= 100


def test_sequence_probabilities_sum_to_one(spark):
    docs = documents(spark, [(i, " ".join(prose(i, 30, 5))) for i in range(20)] + [(None, None)])
    counts = sequence_model.count_words(docs)
    model = sequence_model.train(docs, counts, states=3, vocabulary=4)
    assert abs(model.emit.sum(0) - 1).max() < 1e-9 and abs(model.move.sum(1) - 1).max() < 1e-9
    ids = np.array([0, 3, 1, 4])  # brute force over all state paths
    total = sum(model.start[p[0]] * np.prod([model.emit[i, s] for i, s in zip(ids, p, strict=True)])
                * np.prod([model.move[a, b] for a, b in zip(p, p[1:], strict=False)])
                for p in np.ndindex(3, 3, 3, 3))
    assert np.isclose(sequence_model.forward(model, [ids, ids[:1]])[0], np.log(total))
    whole = {r.doc_id: r for r in sequence_model.score(docs, model, counts).collect()}
    split = {r.doc_id: r for r in sequence_model.score(docs, model, counts, counted=4).collect()}
    assert all(abs(whole[i].score - split[i].score) < 1e-6 and whole[i].n_known == split[i].n_known for i in whole)


def test_word_frequency_scores_equal_brute_force(spark, odd):
    seen = [(i, " ".join(prose(i, 40, 30)) + (" Once" if i == 3 else "")) for i in range(12)] + [(50, None), (51, "")]
    counts = sequence_model.count_words(documents(spark, seen))
    tokens = lambda text: [*(text or "").lower().split(), ""]
    times = Counter(w for _, text in seen for w in tokens(text))
    model = sequence_model.train(documents(spark, seen), counts, states=2, least=5)
    assert set(model.words) == {w for w, n in times.items() if n >= 5}
    for counted in (300_000, 3):  # the second looks most words up by a join
        for r in sequence_model.score(odd.where("doc_id <> 1").unionByName(documents(spark, [(60, "once W1 new")])), model, counts, counted=counted).collect():
            text = {2: None, 3: "", 4: " ", 5: " ".join(prose(1, 120)) + " end", 6: "x " * 30_000, 60: "once W1 new"}[r.doc_id]
            score = sum(math.log10((times[w] + 1) / (times.total() + len(times) + 1)) for w in tokens(text))
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens(text)), sum(w in times for w in tokens(text)), times.total())
            assert math.isclose(r.base_score, score, rel_tol=1e-9)


def test_training_starts_from_blocks_of_texts_of_any_length(spark):
    long = " ".join(map(str, range(5000)))
    blocks = [r.text for r in sequence_model.text_blocks(documents(spark, [*((i, long) for i in range(9)), (10, "short"), (11, None)]), 1.0, 100).collect()]
    assert len(blocks) == 10 and "short" in blocks and len(set(blocks)) == 10
    assert all(b in long and len(b) == 100 for b in blocks if b != "short")


def test_text_statistics(odd):
    rows = odd.select("text", quality_rules.text_statistics(F.col("text")).alias("s")).collect()
    for text, s in rows:
        words = (text or "").split()
        runs = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        hit = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert (s.n_words, s.n_repeat_words, s.word_chars) == (len(words), len(hit), sum(map(len, words)))


def test_rules_reject_what_labels_call_bad(spark, odd):
    rows = [(i, " ".join(w + ("***" if i % 3 == 0 else "") for w in prose(i, 80, 5000))) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(240)], "doc_id long, quality int")
    docs = documents(spark, rows)
    assert {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()} == {i for i in range(240) if i % 3}
    assert quality_rules.judge(odd, labels.limit(0)).where("kept").count() == 3
    model = quality_model.learn(docs, labels)
    assert all((r.score >= 0.5) == (r.doc_id % 3 != 0) for r in quality_model.rate(docs, model).collect())
    assert quality_model.rate(odd, quality_model.learn(odd, labels.limit(0))).where("score = 0.5").count() == odd.count()


def test_quality_gradient_is_that_of_all_pairs():
    draw = np.random.default_rng(3)
    good, bad, w = draw.normal(0.3, 1, (30, 5)), draw.normal(0, 1, (50, 5)), draw.normal(0, 1, 5)
    difference = (good[:, None] - bad).reshape(-1, 5)
    sums = np.zeros((2, 50, 7))  # a step of its own for each document
    for label, x in enumerate((bad, good)):
        sums[label, :len(x)] = np.column_stack([np.ones(len(x)), x @ w, x])
    expected = (difference / (1 + np.exp(difference @ w))[:, None]).mean(0)
    assert np.allclose(quality_model._uphill(sums), expected)


def test_quality_learns_from_every_labelled_document(spark, monkeypatch):
    docs = spark.range(13_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("made up text "), "id").alias("text"))
    seen, train = [], quality_model.train
    monkeypatch.setattr(quality_model, "train", lambda blocks: seen.append(blocks.agg(F.sum(F.length("label"))).first()[0]) or train(blocks, steps=1))
    quality_model.learn(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")))
    assert seen == [13_000]


def test_language_by_family_then_pair(spark, odd):
    ends = {"en": "ing", "de": "ung", "fr": "eau", "es": "ción"}
    rows = [(i, " ".join(w.strip("w0123456789") + chr(97 + int(w[1:]) % 20) + end for w in prose(i, 40)), lang)
            for i, (lang, end) in enumerate(list(ends.items()) * 25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id < 80"))
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert all(found[i] == lang for i, _, lang in rows)
    assert {r.lang_pred for r in language.identify(odd.where("text is null or doc_id in (3, 4)"), model).collect()} == {"und"}


def test_license_notices(spark, odd):
    docs = documents(spark, [(1, "text\nReleased under the MIT license\nmore"), (2, "Released"), (3, "LICENSED under CC-BY-NC 4.0!")])
    found = {r.doc_id: (r.license, r.line) for r in licenses.license_summary(docs).collect()}
    assert found == {1: ("MIT", 2), 2: (None, None), 3: ("CC-BY-NC-4.0", 0)}
    assert licenses.license_summary(odd).where("license is not null").count() == 0


def test_short_license_notices_and_tags(spark):
    said = {"This work is licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
            "Released under the GPL v3 license": "GPL-3.0", "Released under the GPL v2 license": "GPL-2.0",
            "SPDX-License-Identifier: EPL-2.0": None, "SPDX-License-Identifier: ISC": None, "Released under the license of the lake": None,
            **{f"// SPDX-License-Identifier: {name}": name for name in licenses.NOTICES}}
    docs = documents(spark, [(i, f"some words before\n{text}\nand some after") for i, text in enumerate(said)])
    found = {r.doc_id: r.license for r in licenses.license_summary(docs).collect()}
    assert {text: found[i] for i, text in enumerate(said)} == said


def test_license_notices_inside_lines_and_full_texts(spark):
    full = {name: text for name, text in licenses.templates() if len(text) > 500}
    rows = [(1, "This project is released under the MIT License."), (2, "Own words.\nLicensed under the Apache License,\nVersion 2.0. More words"),
            (3, "Released under the MIT License.\n" * 3), (4, "A license to say more about software and its use.")]
    rows += [(10 + i, f"Copyright someone\n\n{text}\nand more words") for i, text in enumerate(full.values())]
    found = {r.doc_id: (r.license, r.line, r.n_notices) for r in licenses.license_summary(documents(spark, rows)).collect()}
    assert found == {1: ("MIT", 1, 1), 2: ("Apache-2.0", 2, 1), 3: ("MIT", 1, 3), 4: (None, None, 0)} | {
        10 + i: (name, 3, 1) for i, name in enumerate(full)}


def test_page_text():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use</div>
    <article><h1>A &amp; B</h1><p>First, with <b>bold<br>words<p>Second &eacute;.</article><div id="comments"><p>Nice, really!</p></div>
    <aside>More</aside><footer>&copy; x</footer>"""
    assert page_text.main_text(page) == "A & B\n\nFirst, with bold words\n\nSecond é."
    assert [page_text.main_text(x) for x in (None, "", "<p", "<script>x</script>")] == [""] * 4


def test_page_text_inside_named_frames_and_forms():
    story = "<p>A long story, told well, with words enough.</p>" * 3
    told = "\n\n".join(["A long story, told well, with words enough."] * 3)
    side = '<div class="sidebar"><p>Aside, we sell things.</p></div>'
    thread = '<div id="comments">' + '<article class="comment-body"><p>Nice, really nice, thank you all!</p></article>' * 9 + "</div>"
    for page in (f'<div class="content with-sidebar"><article>{story}</article>{side}</div>{thread}',
                 f'<form action="/"><div>{story}</div>{side}<select><option>One</select></form>',
                 f'<main><form><fieldset>{story}</fieldset></form>{thread}</main>',
                 f'<article>{story}</article><form><p>Your name, please</p></form>{thread}'):
        assert page_text.main_text(f"<html><body>{page}</body></html>") == told


def test_page_text_without_reader_comments_and_hidden_text():
    story, told = "<p>A long story, told well, with words enough.</p>" * 4, ["A long story, told well, with words enough."] * 4
    remark = "<p>Nice, really nice, thank you all!</p>" * 2
    for attributes in ('class="commentlist"', 'class="postComments"', "id=comment-12", 'style="color: red; display: none"', "hidden", 'hidden=""'):
        for page in (f"<article>{story}<div {attributes}>{remark}</div></article>", f"<div>{story}</div><ol {attributes}><li>{remark}</ol>"):
            assert page_text.main_text(f"<body>{page}</body>").split("\n\n") == told, attributes
    for attributes in ('class="commentary"', 'class="a hidden-x"', 'data-x="a hidden b"'):
        assert page_text.main_text(f"<article {attributes}>{story}</article>").split("\n\n") == told


@pytest.mark.parametrize("depth", [1100, 5000])
def test_page_text_of_deeply_nested_pages(depth):
    open_blocks = "".join(f"<div>Part {i}, with words, of the story." for i in range(depth))
    found = page_text.main_text(f"<body>{open_blocks}").split("\n\n")
    assert found[-1] == f"Part {depth - 1}, with words, of the story."
    assert page_text.main_text("<div>" * depth + "<p>Deep, but there." + "</div>" * depth) == "Deep, but there."


def test_page_text_keeps_title_lead_and_close():
    body = "<p>A long story, told well, with words, commas, and more words than the rest.</p>" * 6
    start, close = "<h1>Title</h1><p>The lead.</p>", "<section><p>The end.</p></section>"
    links = '<p><a href="/a">Next story</a></p>'
    for page in (f"<article>{start}<div><div>{body}</div></div>{close}</article>{links}",
                 f"<main>{start}<article>{body}{close}</article>{links}</main>",
                 f"<div>{start}<div><div>{body}</div></div>{close}{links}</div>"):
        found = page_text.main_text(f"<html><body>{page}</body></html>").split("\n\n")
        assert (found[:2], len(found), found[-1]) == (["Title", "The lead."], 9, "The end.")
