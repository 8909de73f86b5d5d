"""Market-basket jobs over online-retail invoice lines: "buyers of X also buy Y", with product names.

Baskets are invoices (a cancellation ``C...`` is its own invoice); items are stock codes compared exactly.
Rules are mined once per job into a stored model and reused for every basket to complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import baskets as B
from sparkmine.operators import prepare as P
from sparkmine.operators.itemset_refresh import refresh_itemsets
from sparkmine.session import work_dir
from sparkmine.sources.tables import read_table

ITEMSET_SUPPORT = 0.01
RULE_SUPPORT = 0.025
RULE_CONFIDENCE = 0.025
BACKTEST_FROM = "2024-09-01 00:00:00"
REFRESH_FROM = "2024-11-01 00:00:00"
SWEEP = (0.5, 0.05, 0.025, 0.01)


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "invoice_lines")


def invoice_lines_as_text(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines with every column as text, the way the retail export arrives."""
    lines = invoice_lines(spark, root)
    return lines.select(*[F.col(c).cast("string").alias(c) for c in lines.columns])


def invoice_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One basket per invoice: its distinct stock codes, sorted; all-NULL invoices get ``[]``."""
    return B.build_baskets(invoice_lines(spark, root), "invoice_no", "stock_code")


def stock_code_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct (stock code, description) pair on invoice lines; NULL descriptions kept."""
    return invoice_lines(spark, root).select("stock_code", "description").distinct()


def stored_baskets(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Build the invoice baskets once, write them at ``path`` and read them back.

    Mining and completion then read the basket table instead of regrouping the raw lines for every pass.
    """
    B.build_baskets(lines, "invoice_no", "stock_code").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def fit_invoice_rules(spark: SparkSession, root: str, min_support: float = RULE_SUPPORT,
                      min_confidence: float = RULE_CONFIDENCE, path: str | None = None,
                      lines: DataFrame | None = None, with_rules: bool = True,
                      baskets: DataFrame | None = None, groups: int = B.BASKET_GROUPS) -> B.RuleModel:
    """Mine itemsets and rules from all invoices and store them as a reusable model.

    Every job that mines takes ``groups``, the groups of baskets that are mined side by side; results do not depend on it.
    """
    if baskets is None:
        source = lines if lines is not None else invoice_lines(spark, root)
        baskets = B.build_baskets(source, "invoice_no", "stock_code")
    return B.RuleModel.fit(spark, baskets, "items", min_support, min_confidence, path or work_dir(spark, "rules"),
                           num_partitions=groups, with_rules=with_rules)


def _mined_with_baskets(spark: SparkSession, root: str, job: str, min_support: float = RULE_SUPPORT,
                        min_confidence: float = RULE_CONFIDENCE,
                        lines: DataFrame | None = None, groups: int = B.BASKET_GROUPS) -> tuple[B.RuleModel, DataFrame]:
    """The invoice baskets written once under a fresh work folder, and the rule model mined from them."""
    run = work_dir(spark, job)
    baskets = stored_baskets(spark, lines if lines is not None else invoice_lines(spark, root), f"{run}/baskets")
    model = fit_invoice_rules(spark, root, min_support, min_confidence, path=f"{run}/rules", baskets=baskets, groups=groups)
    return model, baskets


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = ITEMSET_SUPPORT,
                      groups: int = B.BASKET_GROUPS) -> DataFrame:
    """All itemsets bought together in at least ``min_support`` of invoices, with their counts."""
    model = fit_invoice_rules(spark, root, min_support, 1.0, with_rules=False, groups=groups)
    return model.itemsets


def association_rules(spark: SparkSession, root: str, groups: int = B.BASKET_GROUPS) -> DataFrame:
    """Rules 'baskets holding X also hold y' at support and confidence 0.025."""
    model = fit_invoice_rules(spark, root, groups=groups)
    return model.rules.select("antecedent", "consequent", "confidence", "lift", "support")


def basket_completion(spark: SparkSession, root: str, groups: int = B.BASKET_GROUPS) -> DataFrame:
    """For every invoice, the codes the rules suggest adding to it."""
    model, baskets = _mined_with_baskets(spark, root, "basket_completion", groups=groups)
    return model.suggest(baskets, "invoice_no", "items")


def probe_baskets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "probe_baskets")


def probe_basket_suggestions(spark: SparkSession, root: str, groups: int = B.BASKET_GROUPS) -> DataFrame:
    """Codes to add to each hand-written probe basket, from rules mined on the invoices."""
    model = fit_invoice_rules(spark, root, groups=groups)
    return model.suggest(probe_baskets(spark, root), "basket_id", "items")


def probe_suggestion_text(spark: SparkSession, root: str, groups: int = B.BASKET_GROUPS) -> DataFrame:
    """Each probe basket's suggestions as one readable ``'a, b'`` string."""
    return B.suggestion_text(probe_basket_suggestions(spark, root, groups), "basket_id", "prediction")


def bought_together(spark: SparkSession, root: str, model_path: str | None = None, groups: int = B.BASKET_GROUPS) -> DataFrame:
    """Whole job: for each probe basket, the products buyers also buy, with every name they carry.

    The export is read as text, the rule model is mined once and stored (at ``model_path`` when given; a
    model already stored there is reused instead of mined again), and the suggestions are named by a join
    against the catalogue of (code, description) pairs - no per-basket lookups.
    """
    lines = invoice_lines_as_text(spark, root)
    if model_path and B.RuleModel.exists(spark, model_path):
        model = B.RuleModel.load(spark, model_path)
    else:
        model = fit_invoice_rules(spark, root, lines=lines, path=model_path, groups=groups)
    suggestions = model.suggest(probe_baskets(spark, root), "basket_id", "items")
    return B.describe_predictions(suggestions, lines, "basket_id", "prediction", "stock_code", "description")


def predicted_item_descriptions(spark: SparkSession, root: str, groups: int = B.BASKET_GROUPS) -> DataFrame:
    """Names of the suggested products for every invoice at once."""
    lines = invoice_lines(spark, root)
    model, baskets = _mined_with_baskets(spark, root, "predicted_item_descriptions", lines=lines, groups=groups)
    suggestions = model.suggest(baskets, "invoice_no", "items")
    return B.describe_predictions(suggestions, lines, "invoice_no", "prediction", "stock_code", "description")


def support_threshold_sweep(spark: SparkSession, root: str, groups: int = B.BASKET_GROUPS) -> DataFrame:
    """Itemset and rule counts at supports 0.5, 0.05, 0.025 and 0.01 (confidence = support), mined once."""
    lowest = min(SWEEP)
    model = fit_invoice_rules(spark, root, lowest, lowest, groups=groups)
    return B.threshold_sweep(model, SWEEP)


def probe_code_lines(spark: SparkSession, root: str) -> DataFrame:
    """All invoice lines whose stock code is named in any probe basket, repeats kept."""
    codes = probe_baskets(spark, root).select(F.explode("items").alias("stock_code"))
    return P.filter_in(invoice_lines(spark, root), "stock_code", codes).select(
        "invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"
    )


def rule_coverage(spark: SparkSession, root: str, groups: int = B.BASKET_GROUPS) -> DataFrame:
    """How many invoices the rules complete with at least one code at supports 0.5, 0.05, 0.025 and 0.01
    (confidence = support), mined once at the lowest setting."""
    lowest = min(SWEEP)
    model, baskets = _mined_with_baskets(spark, root, "rule_coverage", lowest, lowest, groups=groups)
    return B.coverage_sweep(model, baskets, "invoice_no", "items", SWEEP)


def rule_backtest(spark: SparkSession, root: str, first_test_day: str = BACKTEST_FROM, groups: int = B.BASKET_GROUPS) -> DataFrame:
    """How well 'buyers of X also buy Y', mined from the invoices before ``first_test_day``, holds from then on.

    A pair of codes needs 2.5% of the earlier invoices. Invoices are dated by their earliest line.
    """
    run = work_dir(spark, "rule_backtest")
    baskets = invoice_lines(spark, root).groupBy("invoice_no").agg(
        F.array_sort(F.collect_set("stock_code")).alias("items"), F.min("invoice_date").alias("invoice_date")
    )
    baskets.write.parquet(f"{run}/baskets")
    baskets = spark.read.parquet(f"{run}/baskets")
    is_later = F.col("invoice_date") >= F.lit(first_test_day).cast("timestamp_ntz")
    model = fit_invoice_rules(spark, root, path=f"{run}/rules", baskets=baskets.where(~is_later), min_confidence=0.0,
                              groups=groups)
    rules = model.rules.where(F.size("antecedent") == 1).select(
        F.col("antecedent")[0].alias("antecedent"), "consequent", F.col("confidence").alias("train_confidence")
    )
    return B.backtest(rules, baskets.where(is_later), "invoice_no", "items")


def itemset_refresh(spark: SparkSession, root: str, first_new_day: str = REFRESH_FROM, min_support: float = RULE_SUPPORT,
                    groups: int = B.BASKET_GROUPS) -> DataFrame:
    """Itemsets that are frequent before or after the invoices from ``first_new_day`` on arrive, and how they fared.

    The earlier invoices are mined and the result stored; the later ones then update it. Invoices are dated by their
    earliest line, and one without any date counts as new.
    """
    run = work_dir(spark, "itemset_refresh")
    is_old = F.coalesce(F.min("invoice_date") < F.lit(first_new_day).cast("timestamp_ntz"), F.lit(False))
    invoice_lines(spark, root).groupBy(F.col("invoice_no").alias("basket")).agg(
        F.array_sort(F.collect_set("stock_code")).alias("items"), is_old.alias("is_old")
    ).write.parquet(f"{run}/baskets")
    baskets = spark.read.parquet(f"{run}/baskets")
    old = baskets.where("is_old")
    B.mine_itemsets(old, "items", min_support, groups).write.parquet(f"{run}/known")
    return refresh_itemsets(spark.read.parquet(f"{run}/known"), old, baskets.where("not is_old"), min_support, f"{run}/refresh")
