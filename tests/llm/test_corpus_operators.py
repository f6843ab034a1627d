import os
import random
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
import tokenizers

import corpus_pipeline
from candlelake.llm import class_model, language_id, packing, pieces, shingle_join, vector_links
from candlelake.llm.components import connected_components
from candlelake.llm.text import shingles

from . import plain

FOLDER = Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def texts():
    return plain.made_up_texts(300, seed=11)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, size long")


def components(nodes, links):
    """Smallest reachable node of every node."""
    found = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_connected_components(spark):
    draw = random.Random(5)
    links = [(draw.randint(0, 400), draw.randint(0, 400)) for _ in range(220)] + [(1000 + k, 1001 + k) for k in range(60)]
    links += [(5000, 5000 + k) for k in range(50)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = components({x for a, b in links for x in (a, b) if a != b}, [(a, b) for a, b in links if a != b])
    assert {row.node: row.component for row in found} == want and len(found) == len(want)


def test_piece_ids_equal_the_library(docs, texts):
    model = (FOLDER / pieces.PIECES_FILE).read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    own = pieces.PieceEncoder(model)
    assert own.encode(texts) == [",".join(map(str, library.encode(text or ""))) for text in texts]
    assert own.corrected == 0
    assert all(own.merge(part) == ids for part, ids in own.known.items())
    counts = {row.doc_id: row.n_tokens for row in pieces.round_trip(docs, model).collect()}
    assert counts == {k: len(library.encode(text or "")) for k, text in enumerate(texts)}


def best_fit(lengths, capacity):
    """Sequences that plain best-fit decreasing opens."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, k) for k, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


SPECIAL = ["a <|endoftext|> b", "x<|endoftext|>y.", "<|ENDOFTEXT|>", "<|startoftext|><|endoftext|>,", "< |endoftext|>", "<b>Bold</b>. <", "a \x01 b\x01c"]


def test_packed_ids_equal_the_library(spark, texts):
    definition = (FOLDER / packing.TOKENIZER_FILE).read_text(encoding="utf-8")
    library = tokenizers.Tokenizer.from_str(definition)
    rows = list(enumerate(texts + SPECIAL))
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), definition).collect()
    want = {}
    for k, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            own = np.array(ids[start : start + 2048], "<u4")
            want[k, piece] = (len(own), crc32(own.tobytes()))
    assert {(row.doc_id, row.piece): (row.length, row.ids_crc32) for row in found} == want


def test_packing_places_every_token_once(docs, texts):
    definition = (FOLDER / packing.TOKENIZER_FILE).read_text(encoding="utf-8")
    library = tokenizers.Tokenizer.from_str(definition)
    rows = packing.pack(docs, definition, capacity=64).collect()
    length = Counter()
    taken = {}
    for row in rows:
        length[row.doc_id] += row.length
        assert row.start == row.piece * 64
        taken.setdefault(row.sequence_id, []).append((row.offset, row.length))
    encoded = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert length == {k: len(ids) + 1 for k, ids in enumerate(encoded)}
    for places in taken.values():
        ends = [0]
        for offset, own in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + own)
        assert ends[-1] <= 64
    assert len(taken) == best_fit([row.length for row in rows], 64)


def near_copies(draw):
    """Families of texts with a few changed words each, around a passage that most texts share."""
    passage = [f"shared{k}" for k in range(40)]
    texts = [None, "", "  ", "one", "One", "two words", "two  words"]
    for family in range(12):
        base = [f"w{family}x{k}" for k in range(draw.choice([6, 30, 120]))]
        for _ in range(draw.choice([1, 2, 25])):
            own = list(base)
            for _ in range(draw.randint(0, 5)):
                own[draw.randrange(len(own))] = f"new{draw.random()}"
            texts.append(" ".join(own + passage * (family % 2)))
    return texts + texts[-3:]


def test_similar_documents_equal_all_pairs(spark):
    texts = near_copies(random.Random(3))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, token string")
    sets = [set(shingles(text).tolist()) for text in texts]
    links = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    want = components(range(len(sets)), links)
    found = shingle_join.similar_documents(docs).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == {
        k: (len(own), want[k]) for k, own in enumerate(sets)
    }
    kept = shingle_join.keep_one_of_each(docs.unionByName(docs)).groupBy("doc_id").count().collect()
    assert len(kept) == len(set(want.values())) and all(row["count"] == 1 for row in kept)


def test_vector_links_find_nearly_all_pairs(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(60, 16))
    vectors = np.concatenate([base, np.repeat(base[:20], 6, axis=0) + 0.12 * draw.normal(size=(120, 16)), base[:5]])
    rows = [(k, v.tolist(), k % 60 % 2) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, base[0].tolist(), None), (904, [None] * 16, 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {row.vec_id: row for row in vector_links.near_duplicates(frame).collect()}
    exact = vector_links.unit(vectors)
    similar = (exact @ exact.T >= vector_links.SIMILARITY) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    want = similar.sum(axis=1) - 1
    got = np.array([found[k].n_links for k in range(len(rows))])
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum() > 0
    for vec_id, *_ in odd:
        assert (found[vec_id].n_links, found[vec_id].component_id, found[vec_id].kept) == (0, vec_id, True)


def test_vector_links_of_a_large_group_are_complete(spark):
    draw = np.random.default_rng(8)
    near = draw.normal(size=8) + 0.25 * draw.normal(size=(7000, 8))
    vectors = np.concatenate([near, draw.normal(size=(5000, 8))])
    frame = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {row.vec_id: row.n_links for row in vector_links.near_duplicates(frame).collect()}
    exact = vector_links.unit(vectors)
    assert len(vectors) > vector_links.BLOCK
    for start in range(0, len(exact), 1000):
        want = (exact[start : start + 1000] @ exact.T >= vector_links.SIMILARITY).sum(axis=1) - 1
        assert [found[start + k] for k in range(len(want))] == want.tolist()


def test_class_model_counts_exactly_and_beats_word_counts(spark):
    draw = random.Random(1)
    kinds = [[f"{kind}{k}" for k in range(15)] for kind in ("noun", "verb", "thing")]
    texts = [" ".join(draw.choice(kinds[k % 3]) for k in range(60)) for _ in range(300)] + [None, "", "Unseen words"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    held_out = docs.doc_id % 5 == 2
    rows = {row.doc_id: row for row in class_model.score(docs, held_out).collect()}
    tokens = [[*(text or "").lower().split(), "\n"] for text in texts]
    counts = Counter(token for k, own in enumerate(tokens) if k % 5 != 2 for token in own)
    total = sum(counts.values())
    for k, own in enumerate(tokens):
        want = sum(np.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in own)
        assert rows[k].base_score == pytest.approx(want)
        assert (rows[k].n_tokens, rows[k].n_known) == (len(own), sum(token in counts for token in own))
    tested = [row for k, row in rows.items() if k % 5 == 2 and k < 300]
    assert sum(row.score for row in tested) > 0.8 * sum(row.base_score for row in tested)


def test_class_model_score_equals_its_definition(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choice("abcdefgh") * draw.choice([1, 1, 2, 9]) for _ in range(20)) for _ in range(60)]
    texts += ["once upon", None, "", "a a a"]
    docs = spark.createDataFrame([(k, text, False) for k, text in enumerate(texts)], "doc_id long, text string, held_out boolean")
    saved = class_model.tokenised(docs)
    fitted = class_model.fit(saved, class_model.count_words(saved))
    known = fitted.vocabulary()
    words = [[*(text or "").split(), None] for text in texts]
    counts = Counter(word for own in words for word in own)
    rest, end = fitted.classes, fitted.classes + 1
    owner = {None: end}
    for word in counts.keys() - {None}:
        at, is_known = known.place(class_model.tokens(word)[:1])
        assert bool(is_known[0]) == (counts[word] >= class_model.LEAST_COUNT)
        owner[word] = int(known.owner[at[0]]) if is_known[0] else rest
    steps = Counter((owner[a], owner[b]) for own in words for a, b in zip([None, *own], own))
    size = Counter()
    for word, count in counts.items():
        size[owner[word]] += count + 1
    size[rest] += 1
    held_out = docs.doc_id < 0
    for row in class_model.score(docs, held_out).collect():
        own = words[row.doc_id]
        want = 0
        for a, b in zip([None, *own], own):
            before = sum(steps[owner[a], c] + 0.5 for c in range(fitted.classes + 2))
            want += np.log10((steps[owner[a], owner[b]] + 0.5) / before) + np.log10((counts[b] + 1) / size[owner[b]])
        assert row.score == pytest.approx(want)


def test_every_repeated_word_has_a_class(spark):
    draw = random.Random(2)
    kinds = [[f"{kind}{k}" for k in range(700)] for kind in ("noun", "verb", "thing")]
    texts = [" ".join(draw.choice(kinds[k % 3]) for k in range(60)) for _ in range(600)]
    docs = spark.createDataFrame([(k, text, False) for k, text in enumerate(texts)], "doc_id long, text string, held_out boolean")
    saved = class_model.tokenised(docs)
    fitted = class_model.fit(saved, class_model.count_words(saved))
    model = fitted.vocabulary()
    counts = Counter(token for text in texts for token in text.split())
    repeated = [token for token, count in counts.items() if count >= class_model.LEAST_COUNT]
    at, known = model.place(class_model.tokens(" ".join(repeated))[:-1])
    assert len(repeated) > 2000 and known.all() and (model.owner[at] < fitted.classes).all()
    # Words of one kind stand in the same places, so no class mixes kinds much.
    mixed = Counter((int(own), token[:4]) for own, token in zip(model.owner[at], repeated))
    largest = Counter()
    for (own, _), count in mixed.items():
        largest[own] = max(largest[own], count)
    assert sum(largest.values()) > 0.9 * len(repeated)


def test_languages_of_held_out_texts(spark):
    table = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(table).select("doc_id", "text", "lang")
    found = language_id.identify(docs, docs.where("doc_id % 3 <> 1")).join(docs, "doc_id").where("doc_id % 3 = 1")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3")], "doc_id long, text string")
    assert {row.lang_pred for row in language_id.identify(odd, docs).collect()} == {"und"}
    assert {row.lang_pred for row in language_id.identify(odd, docs.limit(0)).collect()} == {"und"}


def test_every_labelled_language_is_learned(spark):
    # Made-up languages, each with letters of its own.
    rows = [(k, " ".join([chr(0x4E00 + 3 * k) + chr(0x4E01 + 3 * k)] * 5), f"l{k:03d}") for k in range(230)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {row.doc_id: row.lang_pred for row in language_id.identify(docs, docs).collect()} == {k: lang for k, _, lang in rows}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    definition = (FOLDER / packing.TOKENIZER_FILE).read_text(encoding="utf-8")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert shingle_join.similar_documents(docs).isEmpty()
    assert packing.pack(docs, definition).isEmpty()
    assert vector_links.near_duplicates(vectors).isEmpty()
    assert class_model.score(docs, docs.doc_id % 7 == 2).isEmpty()


def test_pipeline_packs_what_the_stages_keep(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    kept = packed.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < kept <= docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_after = stage(spark, docs, folder)
        assert docs_after.columns == docs.columns
