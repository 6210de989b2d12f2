"""Distributed inference with a caller's model over the sentence table.

The model is loaded at most once per Python worker process (cached by its
loader) and applied to Arrow batches of sentences by an iterator pandas UDF,
so the per-row cost is the model call alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MODELS: dict = {}


def cached_model(loader: Callable[[], Callable[[pd.Series], pd.Series]]):
    """The model built by ``loader`` in this process, built on first use."""
    model = _MODELS.get(loader)
    if model is None:
        model = _MODELS[loader] = loader()
    return model


def apply_sentence_model(sentences: DataFrame, loader: Callable[[], Callable[[pd.Series], pd.Series]],
                         text: str = "sentence", output: str = "class") -> DataFrame:
    """Add ``output``: the class the loaded model gives each sentence.

    ``loader`` returns a function from a pandas Series of texts to a Series
    of integer classes; it must be picklable (a module-level function).
    """
    @F.pandas_udf("int")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = cached_model(loader)
        for texts in batches:
            yield model(texts).astype("Int32")

    return sentences.withColumn(output, classify(F.col(text)))


class NaiveBayesFileModel:
    """Loader of a naive Bayes model table saved as Parquet (``label, term,
    log_prob``); the loaded model classes texts by their words."""

    def __init__(self, path: str):
        self.path = path

    def __hash__(self):
        return hash(("nb", self.path))

    def __eq__(self, other):
        return isinstance(other, NaiveBayesFileModel) and other.path == self.path

    def __call__(self):
        import re

        import numpy as np
        import pyarrow.dataset as ds

        table = ds.dataset(self.path, format="parquet").to_table().to_pandas()
        priors = table[table["term"].isna()].set_index("label")["log_prob"].sort_index()
        classes = priors.index.to_numpy()
        terms = table[table["term"].notna()].pivot(index="term", columns="label", values="log_prob")
        terms = terms.reindex(columns=classes)
        index = {t: i for i, t in enumerate(terms.index)}
        weights = terms.to_numpy()
        base = priors.to_numpy()
        # Letters, apostrophes and hyphens, as the word rule of the Spark side.
        word = re.compile(r"(?:[^\W\d_]|['-])+")

        def predict(texts: pd.Series) -> pd.Series:
            out = []
            for t in texts:
                score = base.copy()
                if isinstance(t, str):
                    for w in word.findall(t.lower()):
                        i = index.get(w)
                        if i is not None:
                            score = score + weights[i]
                out.append(int(classes[int(np.argmax(score))]))
            return pd.Series(out)

        return predict
