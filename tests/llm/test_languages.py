"""The language model's recursions, against walking each text word by word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shopstream.llm import languages
from shopstream.llm.languages import FEATURES, LanguageModel, Sequences


def slow_posteriors(local, moves):
    """One text's language probabilities per word, by the definition of the recursions."""
    ahead, behind = local.copy(), np.ones_like(local)
    for i in range(1, len(local)):
        ahead[i] *= ahead[i - 1] @ moves
        ahead[i] /= ahead[i].sum()
    for i in range(len(local) - 1, 0, -1):
        behind[i - 1] = moves @ (local[i] * behind[i])
        behind[i - 1] /= behind[i - 1].sum()
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True)


def test_long_texts_take_few_steps(monkeypatch):
    """Texts of no word, of one, of whole blocks and of many; made-up words and weights."""
    draw = np.random.default_rng(4)
    sizes = [0, 1, 64, 65, 0, 20_000, 130]
    texts = [" ".join("".join(map(chr, draw.integers(97, 123, 3))) for _ in range(size)) for size in sizes]
    words = Sequences.of(pa.array([t.encode() for t in texts], pa.binary()))
    model = LanguageModel(["a", "b", "c"], draw.normal(size=(FEATURES, 3)), np.zeros((FEATURES, 3)), draw.normal(size=(3, 3)))
    scores = sum(model.affixes[words.affixes[:, kind]] for kind in range(words.affixes.shape[1]))
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    wanted = [slow_posteriors(local[a:b], np.exp(model.moves)) for a, b in zip(words.firsts, words.firsts[1:])]

    calls, scaled = [], languages.scaled
    monkeypatch.setattr(languages, "scaled", lambda rows: calls.append(len(rows)) or scaled(rows))
    assert np.allclose(model.posteriors(words)[0], np.concatenate(wanted), atol=1e-9)
    assert len(calls) < 1_000
