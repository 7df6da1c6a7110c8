"""Trains a model on the catalog and writes its predictions and holdout evaluation metrics."""

from pyspark.sql import DataFrame

from shelfmart.jobs import Report
from shelfmart.models.bestsellers import predict_bestsellers, ranking_quality
from shelfmart.models.category import category_accuracy, predict_missing_category
from shelfmart.models.weight import predict_missing_weight, weight_error
from shelfmart.sources.tables import Table
from shelfmart.warehouse import Warehouse

# Model name -> (train-and-predict function, evaluation function).
MODELS = {
    "category": (predict_missing_category, category_accuracy),
    "weight": (predict_missing_weight, weight_error),
    "bestsellers": (predict_bestsellers, ranking_quality),
}


def predictions_table(warehouse: Warehouse, model_name: str) -> Table:
    """Return the table holding the model's latest prediction for every book."""
    return warehouse.table(f"predictions/{model_name}")


def predict(catalog: DataFrame, warehouse: Warehouse, model_name: str) -> Report:
    """Train the model, write its predictions and report its metrics on the test set."""
    train_and_predict, evaluate = MODELS[model_name]
    predictions = predictions_table(warehouse, model_name).replace(
        train_and_predict(catalog)
    )
    return (
        warehouse.table(f"reports/{model_name}_model")
        .replace(evaluate(predictions))
        .first()
        .asDict()
    )
