"""Planning questions answered from the stored-model forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import answers as A
from tillcast.operators import reports as R
from tillcast.plans.forecast import ForecastRun, sales_run
from tillcast.sources.tables import read_table


def _questions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "questions")


def validate_questions(spark: SparkSession, root: str) -> DataFrame:
    """Length check of every planning question."""
    return A.validate_questions(_questions(spark, root))


def route_intent(spark: SparkSession, root: str) -> DataFrame:
    """Intent and category of every planning question."""
    return A.route_intent(_questions(spark, root))


def _restock(run: ForecastRun) -> DataFrame:
    summary = run.summary  # first, as it writes the rows that the forecasts read back
    return A.restock_answer(run.board, summary, R.restock_priorities(run.board))


def _revenue(run: ForecastRun) -> DataFrame:
    return A.revenue_answer(R.revenue_outlook(run.board), run.board)


def restock_answer(spark: SparkSession, root: str) -> DataFrame:
    """What to restock first, with the model error as a buffer."""
    return _restock(sales_run(spark, root))


def revenue_answer(spark: SparkSession, root: str) -> DataFrame:
    """The forecast revenue leader and total."""
    return _revenue(sales_run(spark, root))


def accuracy_answer(spark: SparkSession, root: str) -> DataFrame:
    """The model's holdout errors."""
    return A.accuracy_answer(sales_run(spark, root).summary)


def category_answer(spark: SparkSession, root: str) -> DataFrame:
    """The forecast outlook of each routable category."""
    return A.category_answer(sales_run(spark, root).board)


def brief_answer(spark: SparkSession, root: str) -> DataFrame:
    """The default planning brief."""
    return A.brief_answer(sales_run(spark, root).board)


def forecast_context(spark: SparkSession, root: str) -> DataFrame:
    """One line of forecast facts per SKU, for a language model's context."""
    run = sales_run(spark, root)
    summary = run.summary  # first, as it writes the rows that the forecasts read back
    return A.forecast_context(run.board, summary, run.config.horizon)


def answers_for(run: ForecastRun, questions: DataFrame) -> DataFrame:
    """Answer ``questions`` from the tables of ``run``."""
    restock = _restock(run)  # first, as it cites the summary, which writes the rows that the forecasts read back
    board = run.board
    table = A.answer_table(restock, _revenue(run), A.accuracy_answer(run.summary), A.category_answer(board), A.brief_answer(board))
    has = board.limit(1).count() > 0
    return A.answer_questions(A.route_intent(questions), table, has)


def answer_questions(spark: SparkSession, root: str) -> DataFrame:
    """Every planning question answered by its routed intent."""
    return answers_for(sales_run(spark, root), _questions(spark, root))
