"""Score contract rows as they arrive in the current layer with a fixed, already fitted model,
appending the scores to a Parquet sink (exactly once through the stream's checkpoint).

The model is stored with the stream's state, so that a resumed stream goes on with the same one."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagforge.operators.models import Preprocessor, score_rows


def contract_features(rows: DataFrame, layer_name: str = "Standard") -> DataFrame:
    """Contract-layer rows in the extract's feature vocabulary."""
    return rows.select("ctt_cms_contract_number", "ctt_delivering_entity", "ctt_reporting_date",
                       F.lit(layer_name).alias("layer_name"), "ctt_asset_type_segment",
                       F.lit("XX00").alias("entity_name"), "ctt_financed_amount", "ctt_term_months")


def stored_model(spark: SparkSession, folder: str,
                 fit: Callable[[], tuple[Preprocessor, LogisticRegressionModel]]) -> tuple[Preprocessor, LogisticRegressionModel]:
    """Preprocessing and model from a folder; the first call fits and stores them there."""
    settings = os.path.join(folder, "settings")
    try:
        stored = json.loads(spark.read.text(settings, wholetext=True).first()[0])
        return Preprocessor(**stored["preprocessor"]), LogisticRegressionModel.load(os.path.join(folder, stored["model"]))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    prep, model = fit()
    name = f"model-{uuid.uuid4().hex}"
    model.save(os.path.join(folder, name))  # the settings come last: without them the model doesn't count
    text = json.dumps({"model": name, "preprocessor": asdict(prep)})
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(settings)
    return prep, model


def score_stream(rows: DataFrame, prep: Preprocessor, model) -> DataFrame:
    scored = score_rows(model, prep.transform(contract_features(rows)))
    return scored.select("ctt_cms_contract_number", "ctt_delivering_entity", "ctt_reporting_date", "score",
                         "prediction")


def start(rows_stream: DataFrame, prep: Preprocessor, model, sink_dir: str, checkpoint_dir: str,
          available_now: bool = True):
    w = (score_stream(rows_stream, prep, model).writeStream.format("parquet").outputMode("append")
         .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
