"""Batch five-class sentiment scoring of review texts.

Scoring runs in ``mapInPandas``: the scorer is built once per task and
applied to Arrow batches of 64 texts, keeping the winning class and its
probability. The scorer is pluggable:

* :class:`LexiconScorer` (default) - a small Portuguese polarity lexicon
  turned into five class probabilities; deterministic and dependency-free;
* :class:`OnnxScorer` - a pretrained transformer exported to ONNX with its
  ``tokenizer.json``, truncating to 512 tokens; used when a model path is
  given and ``onnxruntime`` / ``tokenizers`` are importable.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

CLASSES = ("Very Negative", "Negative", "Neutral", "Positive", "Very Positive")
# Five classes to three polarities.
TO_POLARITY = {"Very Negative": "negativo", "Negative": "negativo", "Neutral": "neutro",
               "Positive": "positivo", "Very Positive": "positivo"}
BATCH = 64
MAX_TOKENS = 512

POSITIVE_WORDS = frozenset(
    "otimo otima excelente bom boa perfeito perfeita recomendo adorei amei satisfeito satisfeita parabens "
    "rapido rapida lindo linda qualidade gostei top confiavel certo correto obrigado obrigada super melhor "
    "maravilhoso incrivel feliz funciona conforme embalado antes".split())
NEGATIVE_WORDS = frozenset(
    "pessimo pessima ruim atrasou atraso atrasado defeito defeituoso quebrado quebrada nunca reembolso "
    "cancelado cancelada errado errada decepcionado decepcionada devolucao faltando faltou demorou "
    "aguardando horrivel lixo problema nao".split())
NEUTRAL_WORDS = frozenset("razoavel regular normal ok simples mediano poderia mas".split())


def _plain(text: str) -> str:
    text = unicodedata.normalize("NFKD", text.lower()).encode("ascii", "ignore").decode()
    return re.sub(r"[^a-z\s]", " ", text)


class LexiconScorer:
    """Polarity balance of lexicon words mapped to five class probabilities."""

    labels = CLASSES
    centers = np.array([-1.0, -0.5, 0.0, 0.5, 1.0])

    def score(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.labels)))
        for i, text in enumerate(texts):
            words = _plain(text or "").split()
            pos = sum(w in POSITIVE_WORDS for w in words)
            neg = sum(w in NEGATIVE_WORDS for w in words)
            neu = sum(w in NEUTRAL_WORDS for w in words)
            balance = (pos - neg) / (pos + neg + neu + 1.0)
            strength = 1.0 + pos + neg
            logits = -strength * np.abs(self.centers - balance) * 2.0
            exp = np.exp(logits - logits.max())
            out[i] = exp / exp.sum()
        return out


class OnnxScorer:
    """A pretrained sequence classifier exported to ONNX (five logits)."""

    labels = CLASSES

    def __init__(self, model_path: str, tokenizer_path: str):
        import onnxruntime
        from tokenizers import Tokenizer

        self.session = onnxruntime.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.enable_truncation(MAX_TOKENS)
        self.tokenizer.enable_padding()
        self.inputs = {i.name for i in self.session.get_inputs()}

    def score(self, texts: list[str]) -> np.ndarray:
        enc = self.tokenizer.encode_batch([t or "" for t in texts])
        feed = {"input_ids": np.array([e.ids for e in enc], dtype=np.int64),
                "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64)}
        logits = self.session.run(None, {k: v for k, v in feed.items() if k in self.inputs})[0]
        exp = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp / exp.sum(axis=1, keepdims=True)


def make_scorer(model_path: str | None = None, tokenizer_path: str | None = None):
    if model_path and tokenizer_path:
        return OnnxScorer(model_path, tokenizer_path)
    return LexiconScorer()


def score_texts(texts: DataFrame, text_col: str = "review_comment_message", model_path: str | None = None,
                tokenizer_path: str | None = None) -> DataFrame:
    """Append ``sentimiento`` (winning class) and ``confianza`` (its probability)."""
    schema = f"{', '.join(f'`{n}` {t}' for n, t in texts.dtypes)}, sentimiento string, confianza double"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = make_scorer(model_path, tokenizer_path)
        for pdf in batches:
            labels, conf = [], []
            values = pdf[text_col].tolist()
            for start in range(0, len(values), BATCH):
                probs = scorer.score(values[start:start + BATCH])
                best = probs.argmax(axis=1)
                labels += [scorer.labels[j] for j in best]
                conf += probs[np.arange(len(best)), best].tolist()
            yield pdf.assign(sentimiento=labels, confianza=conf)

    return texts.mapInPandas(run, schema)
