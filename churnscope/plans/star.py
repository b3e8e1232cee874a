"""Star schema: staging view, three dimensions with dense keys, and the churn fact.

Dimensions are distinct attribute combinations numbered 1..N in text order
(binary, nulls last) by ``dense_number``, so keys equal a global row numbering
whatever the partitioning. The fact joins staging to the customer dimension
on ``customer_id`` (both large; hot ids are split off by ``skew_join``) and
looks up contract and payment keys in the two small dimensions, broadcast
behind their exact row counts.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.joins import hot_keys, join_small, skew_join
from churnscope.operators.local import from_arrow
from churnscope.operators.numbering import (DEFAULT_SMALL_ROWS, SMALL_ROWS_CONF, Numbered,
                                            dense_number, number_local)
from churnscope.schemas import DEMOGRAPHIC_COLUMNS, FACT_COLUMNS, GOLD_COLUMNS
from churnscope.session import run_dir

CUSTOMER_COLUMNS = ["customer_id", *DEMOGRAPHIC_COLUMNS]
CONTRACT_COLUMNS = ["contract", "tenure_bucket"]
PAYMENT_COLUMNS = ["payment_method", "paperless_billing"]
DIMENSIONS = {"dim_customer": (CUSTOMER_COLUMNS, "customer_key"),
              "dim_contract": (CONTRACT_COLUMNS, "contract_key"),
              "dim_payment": (PAYMENT_COLUMNS, "payment_key")}
SMALL_DIMENSIONS = ("dim_contract", "dim_payment")


class Star:
    """Staging rows, the three dimensions and the fact, built on first use.

    ``fact`` carries the dense customer key and needs the numbered customer
    dimension. ``measure_fact`` has the same rows without ``customer_key``:
    each staging row is repeated once per demographic variant of its id, as in
    the fact, but nothing is numbered, so reports that never read the
    customer key skip that step.
    """

    def __init__(self, stg: DataFrame, stored: dict[str, DataFrame] | None = None,
                 rows: dict[str, int] | None = None):
        self.stg = stg
        self._stored = stored or {}
        self.rows: dict[str, int] = dict(rows or {})
        self._numbered: dict[str, Numbered] = {}
        self._facts: dict[str, DataFrame] = {}

    def _dimension(self, name: str) -> DataFrame:
        if name in self._stored:
            return self._stored[name]
        if name in SMALL_DIMENSIONS and name not in self._numbered:
            self._numbered.update(small_dimensions(self.stg))
            self.rows.update({n: d.rows for n, d in self._numbered.items()})
        if name not in self._numbered:
            columns, key = DIMENSIONS[name]
            self._numbered[name] = dimension(self.stg, columns, key,
                                             expect_small=name != "dim_customer")
            self.rows[name] = self._numbered[name].rows
        return self._numbered[name].df

    @property
    def dim_customer(self) -> DataFrame:
        return self._dimension("dim_customer")

    @property
    def dim_contract(self) -> DataFrame:
        return self._dimension("dim_contract")

    @property
    def dim_payment(self) -> DataFrame:
        return self._dimension("dim_payment")

    def small_dimension(self, name: str) -> Numbered:
        """A dimension with its exact row count (counted once), for size-checked broadcasts."""
        df = self._dimension(name)
        if name not in self.rows:
            self.rows[name] = df.count()
        return Numbered(df, self.rows[name])

    @property
    def fact(self) -> DataFrame:
        if "fact_churn" in self._stored:
            return self._stored["fact_churn"]
        if "fact" not in self._facts:
            self._facts["fact"] = fact_churn(self.stg, self.dim_customer,
                                             self.small_dimension("dim_contract"), self.small_dimension("dim_payment"))
        return self._facts["fact"]

    @property
    def measure_fact(self) -> DataFrame:
        """Fact rows without ``customer_key`` (all other fact columns)."""
        if "fact_churn" in self._stored or "fact" in self._facts:
            return self.fact.drop("customer_key")
        if "measure" not in self._facts:
            self._facts["measure"] = _with_small_keys(
                self.measures, self.small_dimension("dim_contract"),
                self.small_dimension("dim_payment")).select(
                *[c for c in FACT_COLUMNS if c != "customer_key"])
        return self._facts["measure"]

    @property
    def measures(self) -> DataFrame:
        """Fact rows for figures over all customers, which need no dimension."""
        if "fact_churn" in self._stored:
            return self._stored["fact_churn"]
        if "rows" not in self._facts:
            self._facts["rows"] = repeat_per_variant(self.stg)
        return self._facts["rows"]

    def tables(self) -> dict[str, DataFrame]:
        return {"stg_customers": self.stg, "dim_customer": self.dim_customer,
                "dim_contract": self.dim_contract, "dim_payment": self.dim_payment,
                "fact_churn": self.fact}


def stage(gold: DataFrame) -> DataFrame:
    """stg_customers: the 24 gold columns in fixed order, nothing renamed."""
    return gold.select(*GOLD_COLUMNS)


def dimension(stg: DataFrame, columns: list[str], key: str, expect_small: bool = False) -> Numbered:
    """Distinct ``columns`` (nulls equal) numbered 1..N in text order, nulls last."""
    return dense_number(stg.select(*columns), columns, key, expect_small=expect_small, distinct=True)


def small_dimensions(stg: DataFrame) -> dict[str, Numbered]:
    """The contract and payment dimensions from one pass over staging.

    One grouping-sets aggregation yields the distinct rows of both; when each
    is within the lookup bound they are fetched together and numbered
    locally. Otherwise each is numbered on its own by the distributed path.
    """
    spark = stg.sparkSession
    bound = int(spark.conf.get(SMALL_ROWS_CONF, str(DEFAULT_SMALL_ROWS)))
    cols = [c for name in SMALL_DIMENSIONS for c in DIMENSIONS[name][0]]
    sets = [[F.col(c) for c in DIMENSIONS[name][0]] for name in SMALL_DIMENSIONS]
    both = stg.groupingSets(sets, *cols).agg(F.grouping_id().alias("_set"))
    table = both.limit(2 * bound + 1).toArrow()
    out = {}
    for name in SMALL_DIMENSIONS:
        columns, key = DIMENSIONS[name]
        own_set = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in columns)
        if table.num_rows <= 2 * bound:
            rows = table.filter(pc.equal(table["_set"], own_set)).select(columns)
            if rows.num_rows <= bound:
                local = from_arrow(spark, rows, stg.select(*columns).schema)
                out[name] = number_local(local, columns, key, rows.num_rows)
                continue
        out[name] = dimension(stg, columns, key, expect_small=True)
    return out


def customer_dimension(stg: DataFrame) -> Numbered:
    return dimension(stg, CUSTOMER_COLUMNS, "customer_key")


def contract_dimension(stg: DataFrame) -> Numbered:
    return dimension(stg, CONTRACT_COLUMNS, "contract_key", expect_small=True)


def payment_dimension(stg: DataFrame) -> Numbered:
    return dimension(stg, PAYMENT_COLUMNS, "payment_key", expect_small=True)


def _with_small_keys(rows: DataFrame, dim_contract: Numbered, dim_payment: Numbered) -> DataFrame:
    with_contract = join_small(rows, dim_contract.df, CONTRACT_COLUMNS, "left", dim_contract.rows)
    return join_small(with_contract, dim_payment.df, PAYMENT_COLUMNS, "left", dim_payment.rows)


def repeat_per_variant(stg: DataFrame) -> DataFrame:
    """Staging rows repeated once per demographic variant of their customer id.

    Only ids with several variants multiply rows, so they alone are joined
    back. They are stored once; from the stored size the planner sees whether
    to broadcast them, and adaptive execution splits a hot id otherwise.
    """
    path = run_dir(stg.sparkSession, "variants")
    (stg.select(*CUSTOMER_COLUMNS).distinct()
     .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_variants"))
     .where(F.col("_variants") > 1).write.parquet(path))
    joined = stg.join(stg.sparkSession.read.parquet(path), "customer_id", "left")
    copies = F.sequence(F.lit(1), F.coalesce(F.col("_variants"), F.lit(1)).cast("long"))
    return joined.withColumn("_copy", F.explode(copies)).drop("_variants", "_copy")


def fact_churn(stg: DataFrame, dim_customer: DataFrame, dim_contract: Numbered,
               dim_payment: Numbered) -> DataFrame:
    """One row per staging row and matching customer key, with contract and payment keys.

    The small dimensions come first: their keys replace the texts, so the join to the
    large customer dimension moves narrow rows.
    """
    narrow = _with_small_keys(stg, dim_contract, dim_payment).select(
        *[c for c in FACT_COLUMNS if c != "customer_key"])
    return skew_join(narrow, dim_customer.select("customer_id", "customer_key"), "customer_id", "left",
                     hot=hot_keys(stg, "customer_id")).select(*FACT_COLUMNS)


def build_star(gold: DataFrame) -> Star:
    """Stage gold rows; dimensions and fact are built from them when first used."""
    return Star(stage(gold))


def read_star(spark: SparkSession, paths: dict[str, str]) -> Star:
    """A star stored as Parquet folders, keyed like ``Star.tables()``."""
    t = {name: spark.read.parquet(path) for name, path in paths.items()}
    return Star(t.pop("stg_customers"), stored=t)


def contract_facts(star: Star, how: str = "inner", keyed: bool = False) -> DataFrame:
    """Facts with the contract dimension's contract and tenure_bucket (not the fact's copy).

    ``keyed`` keeps the customer key, which needs the numbered customer dimension.
    """
    fact = star.fact if keyed else star.measure_fact
    small = star.small_dimension("dim_contract")
    return join_small(fact.drop("tenure_bucket"), small.df, "contract_key", how, small.rows)


def payment_facts(star: Star, how: str = "inner") -> DataFrame:
    small = star.small_dimension("dim_payment")
    return join_small(star.measure_fact, small.df, "payment_key", how, small.rows)


def contract_payment_facts(star: Star) -> DataFrame:
    """Facts joined to both small dimensions; a fact with either key null is left out."""
    small = star.small_dimension("dim_payment")
    return join_small(contract_facts(star), small.df, "payment_key", "inner", small.rows)


def segment(df: DataFrame, contract: str | None) -> DataFrame:
    """Rows whose contract equals ``contract`` exactly; a null segment matches nothing."""
    return df.where(F.col("contract") == F.lit(contract).cast("string"))
