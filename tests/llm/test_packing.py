import os

import numpy as np
import pytest

from edgelens.llm.packing import pack, plan_sequences, token_pieces


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_places(rows, capacity):
    """Each sequence is filled without gaps from 0 and not beyond its capacity; returns the number of sequences."""
    sequences = {}
    for length, sequence, offset in rows:
        sequences.setdefault(sequence, []).append((offset, length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def best_fit(lengths, capacity):
    """Sequences that best fit, longest first, needs when it places one piece at a time."""
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [s for s in free if s >= length]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else capacity) - length)
    return len(free)


@pytest.mark.parametrize("lengths", [
    [], [64], [1] * 200, [40] * 30, list(range(1, 65)) * 3, [33] * 5 + [31] * 4 + [7] * 9, [63, 2, 1],
])
def test_every_piece_gets_a_place(spark, lengths):
    frame = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "id int, length int, row string")
    rows = pack(frame.repartition(3), 64).collect()
    assert sorted((r.id, r.length, r.row) for r in rows) == [(i, n, "x") for i, n in enumerate(lengths)]
    used = check_places([(r.length, r.sequence_id, r.offset) for r in rows], 64)
    assert used <= best_fit(lengths, 64)


def test_large_histograms_need_few_sequences_and_few_runs():
    draw = np.random.default_rng(2)
    lengths = np.minimum(draw.lognormal(5.5, 1.1, 500_000).astype(int) + 1, 2048)
    histogram = np.bincount(lengths, minlength=2049) * 1_000_000
    runs, sequences = plan_sequences(histogram)
    assert len(runs) < 50_000
    assert sequences <= 1.002 * (histogram * np.arange(2049)).sum() / 2048


def test_a_piece_beyond_the_capacity_is_refused(spark):
    with pytest.raises(ValueError, match="65"):
        pack(spark.createDataFrame([(65,)], "length int"), 64)


def test_token_ids_are_those_of_the_tokenizer(spark, vocabulary, docs_of):
    from tokenizers import Tokenizer

    texts = [
        None, "", " ", "Plain words, twice: plain WORDS!", "it's 'S 12.5 x²\n\n\ttab", "Éß µm İstanbul! ΟΔΟΣ.", "á ́b",
        "<|endoftext|> as text", "a b　c\x1cd", "long " * 3000,
    ]
    rows = token_pieces(docs_of(texts), vocabulary, 100).orderBy("doc_id", "piece").collect()
    whole = {}
    for r in rows:
        ids = whole.setdefault(r.doc_id, [])
        assert (r.start, r.length) == (len(ids), len(r.ids) // 4) and r.length <= 100
        assert len(ids) == 100 * r.piece
        ids += np.frombuffer(r.ids, "<u4").tolist()
    plain = Tokenizer.from_file(vocabulary)
    assert whole == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
