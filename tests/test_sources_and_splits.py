"""CSV files as exports write them, class shares of the test part, and tables of tone and stars."""

import re

from vitrine.operators.integrate import unify
from vitrine.operators.split import with_test_part
from vitrine.plans import text_models
from vitrine.plans.pipeline import FeaturePipeline
from vitrine.sources.csv_sniff import read_delimited
from vitrine.sources.raw import read_raw_tables, read_source


def test_csv_columns_go_by_name(spark, tmp_path):
    text = '\ufeffseller_city,seller_id,seller_zip_code_prefix\n"rio\nde ""janeiro""",s1,123\n'
    (tmp_path / "sellers.csv").write_text(text, encoding="utf-8")
    row = read_source(spark, str(tmp_path), "sellers", "csv").first()
    assert (row.seller_id, row.seller_city, row.seller_zip_code_prefix, row.seller_state) == ("s1", 'rio\nde "janeiro"', 123, None)


def test_encoding_is_told_by_the_whole_file(spark, tmp_path):
    for encoding in ("latin-1", "utf-8"):
        (tmp_path / encoding).write_text("id;texto\n1;bom\n2;n\u00e3o\n", encoding=encoding)
        assert [r.texto for r in read_delimited(spark, str(tmp_path / encoding), ["id", "texto"]).collect()] == ["bom", "n\u00e3o"]


def test_each_class_has_its_share_of_test_cases(spark):
    rows = spark.range(4000).selectExpr("id div 2 AS order_id", "int(id div 2 % 10 = 0) AS target")
    parts = with_test_part(rows, ["order_id"], "target", 0.25, "salt").toPandas()
    assert (parts.groupby("order_id")["is_test"].nunique() == 1).all()
    assert (parts.groupby("target")["is_test"].mean() - 0.25).abs().max() < 0.01


def test_tone_by_stars_counts_every_scored_text(spark, sf001):
    table = text_models.tone_by_stars(spark, sf001).toPandas()
    scored = text_models.review_sentiment_scoring(spark, sf001).where("review_score between 1 and 5").toPandas()
    assert len(table) == 25 and table["count"].sum() == len(scored)
    assert table.groupby("review_score")["count"].sum().to_dict() == scored.groupby("review_score").size().reindex(range(1, 6), fill_value=0).to_dict()


def test_both_text_models_are_compared_on_the_same_texts(spark, sf001):
    table = text_models.text_model_confusion(spark, sf001).toPandas()
    per_class = table.pivot_table(index="real", columns="model", values="count", aggfunc="sum")
    assert len(table) == 18 and (per_class["tfidf"] == per_class["lexicon"]).all() and per_class["tfidf"].sum() > 0


def test_finished_stages_are_reused_at_once(spark, sf001, tmp_path):
    first, second = (FeaturePipeline(spark, sf001, stage_root=str(tmp_path)) for _ in range(2))
    first.run()
    second.run()
    assert [line.split()[1] for line in second.log] == ["reused"] * 3


def test_items_with_their_review_are_not_shuffled_again(spark, sf001, capsys):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        unify(read_raw_tables(spark, sf001), audit=True).explain("formatted")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("freight_value#" in columns and "review_comment_message#" in columns for columns in shuffled)
