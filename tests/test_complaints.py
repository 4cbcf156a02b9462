"""Themes of bad reviews: every text lies nearest to its own theme, and the figures follow from the themes."""

import numpy as np
import pytest

from vitrine.operators.text import tfidf_weights
from vitrine.plans import complaints
from vitrine.plans.complaints import complaint_themes
from vitrine.plans.pipeline import item_features
from vitrine.plans.text_reports import tfidf_review_vectors


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_themes_hold_together(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = complaint_themes(spark, data_dir).toPandas()
    features = item_features(spark, data_dir).select("order_id", "review_score", "envio_demorado").toPandas()
    bad = set(features.loc[features["review_score"].isin([1, 2]), "order_id"])
    vectors = tfidf_review_vectors(spark, data_dir).toPandas()
    vectors = vectors[vectors["order_id"].isin(bad)]
    table = vectors.pivot_table("weight", ["order_id", "review_comment_message"], "term", fill_value=0.0)
    themes = rows.set_index(["order_id", "review_comment_message"])
    assert themes.index.is_unique and set(themes.index) == set(table.index)

    theme = themes["theme"].reindex(table.index).to_numpy()
    sizes = np.bincount(theme)[1:]
    assert (sizes > 0).all() and list(sizes) == sorted(sizes, reverse=True)
    means = np.array([table.to_numpy()[theme == t].mean(axis=0) for t in range(1, len(sizes) + 1)])
    likeness = table.to_numpy() @ (means / np.linalg.norm(means, axis=1, keepdims=True)).T
    own = likeness[np.arange(len(theme)), theme - 1]
    assert (own >= likeness.max(axis=1) - 1e-9).mean() >= 0.99

    late = features.groupby("order_id")["envio_demorado"].max()
    for number, part in rows.groupby("theme"):
        excess = means[number - 1] - table.to_numpy().mean(axis=0)
        shown = part["theme_terms"].iloc[0].split(", ")
        assert sorted(excess[table.columns.get_indexer(shown)]) == pytest.approx(sorted(excess)[-10:])
        share = late.reindex(part["order_id"]).mean()
        assert part["theme_late_pct"].iloc[0] == pytest.approx(100 * share) and (part["theme_texts"] == len(part)).all()


def test_terms_are_weighed_on_stored_texts(spark, sf001, monkeypatch):
    plans = []

    def watched(docs):
        plans.append(docs._jdf.queryExecution().optimizedPlan().toString())
        return tfidf_weights(docs)

    monkeypatch.setattr(complaints, "tfidf_weights", watched)
    complaints.complaint_themes(spark, sf001)
    assert len(plans) == 1 and "translate" not in plans[0]
