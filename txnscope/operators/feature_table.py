"""The model-ready feature table: fitted on training rows, applied to any rows.

A ``FeatureSpec`` freezes every data-dependent choice made on the training
split (dummy vocabulary, fill values, pruned constant columns) so training
and scoring share one projection. It is a small JSON document stored next to
the model.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.operators.encoding import category_vocabulary, dummy_name, one_hot, vocabulary_dict
from txnscope.schema import (
    AMOUNT_FEATURES,
    CATEGORY_COLUMNS,
    FLAG_FEATURES,
    LABEL,
    NUMERIC_INPUTS,
    TIME_FEATURES,
    TRANSACTION_ID,
    WINDOW_FEATURES,
)

NUMERIC_FEATURES = list(NUMERIC_INPUTS) + list(TIME_FEATURES) + list(AMOUNT_FEATURES) + list(FLAG_FEATURES) + list(WINDOW_FEATURES)


@dataclass
class FeatureSpec:
    numeric: list[str]
    vocabulary: dict[str, list[str]]
    fills: dict[str, float]
    pruned: list[str] = field(default_factory=list)

    @property
    def dummies(self) -> list[str]:
        return [dummy_name(c, v) for c, levels in self.vocabulary.items() for v in levels]

    @property
    def features(self) -> list[str]:
        return [c for c in self.numeric + self.dummies if c not in self.pruned]

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpec":
        return cls(**json.loads(text))


def fit_feature_spec(train: DataFrame, numeric: list[str] = NUMERIC_FEATURES, categories=CATEGORY_COLUMNS) -> FeatureSpec:
    """Fit vocabulary, median fills and constant pruning on the training rows."""
    vocab = vocabulary_dict(category_vocabulary(train, list(categories)))
    med = train.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, 10000).alias(c) for c in numeric]).first()
    fills = {c: float(med[c]) if med[c] is not None else 0.0 for c in numeric}
    spec = FeatureSpec(numeric=list(numeric), vocabulary=vocab, fills=fills)
    encoded = one_hot(fill_missing(train, spec), vocab, drop_source=False)
    varies = encoded.agg(*[(F.min(c) < F.max(c)).alias(c) for c in spec.numeric + spec.dummies]).first()
    spec.pruned = sorted(c for c in spec.numeric + spec.dummies if not varies[c])
    return spec


def fill_missing(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(v)) for c, v in spec.fills.items() if c in df.columns})


def apply_feature_spec(df: DataFrame, spec: FeatureSpec, keep: tuple[str, ...] = (TRANSACTION_ID, LABEL, "split")) -> DataFrame:
    """Key columns plus the spec's features in order, as doubles, with no nulls."""
    encoded = one_hot(fill_missing(df, spec), spec.vocabulary, drop_source=False)
    have = set(encoded.columns)
    feats = [
        (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in have else F.lit(0.0)).alias(c) for c in spec.features
    ]
    return encoded.select(*[c for c in keep if c in have], *feats)
