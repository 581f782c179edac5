import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import data_dir
from tractwise.llm.documents import read_documents, read_labels
from tractwise.llm.model_files import load_model, save_model
from tractwise.llm.quality import QualityModel, fit_quality, score_quality
from tractwise.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tractwise.llm.training import get_valid_labels


def test_save_load_round_trip_preserves_scores(spark, tmp_path):
    docs_df = read_documents(spark, data_dir("sf0.01"))
    labels_df = read_labels(spark, data_dir("sf0.01"))
    scoring_df = docs_df.union(
        make_documents_df(spark, EDGE_CASE_ROWS).select(docs_df.columns)
    )
    models_by_scorer = {
        score_toxicity: fit_toxicity(docs_df, labels_df.filter("toxic = 1"), prior=0.1),
        score_quality: fit_quality(
            docs_df, get_valid_labels(docs_df, labels_df, "quality")
        ),
    }
    for score_fn, model in models_by_scorer.items():
        path = str(tmp_path / type(model).__name__)
        save_model(spark, path, model)
        expected, actual = (
            score_fn(scoring_df, m).collect()
            for m in (model, load_model(spark, path, type(model)))
        )
        assert actual == expected and len({row.score for row in expected}) > 2

    with pytest.raises(ValueError, match="has no ToxicityModel"):
        load_model(spark, str(tmp_path / QualityModel.__name__), ToxicityModel)
