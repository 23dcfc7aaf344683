"""One run's warehouse, built lazily from staged frames.

Each table is a property computed at most once per instance, so a job that
needs several tables shares their common inputs (and the checkpointed
surrogate keys) instead of rebuilding them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import run_concurrently
from tillwise.params import RunParams
from tillwise.plans import customers, marts, staging, warehouse
from tillwise.sources.raw import RAW_TABLES, read_raw_table

DERIVED_TABLES = (
    "dim_customers",
    "dim_products",
    "dim_date",
    "fct_sales",
    "fct_order_items",
    "mart_monthly_sales",
    "mart_product_sales",
    "analytics_customer_rfm",
    "analytics_monthly_revenue",
    "analytics_customer_risk_scoring",
    "analytics_product_performance",
)

# Derived tables in dependency order: every table of a level reads only staged
# tables and tables of earlier levels.
DERIVED_LEVELS = (
    ("dim_customers", "dim_products", "dim_date"),
    (
        "fct_sales", "fct_order_items", "mart_product_sales", "analytics_customer_rfm",
        "analytics_customer_risk_scoring", "analytics_product_performance",
    ),
    ("mart_monthly_sales",),
    ("analytics_monthly_revenue",),
)

# Derived tables whose rows are numbered, and so stored, or taken one by one from such a table.
ROW_BY_ROW = (
    "dim_customers", "dim_products", "fct_sales", "fct_order_items", "analytics_customer_rfm", "analytics_customer_risk_scoring",
)

DERIVED_KEYS = {
    "dim_customers": ("customer_unique_id",),
    "dim_products": ("product_id",),
    "dim_date": ("date",),
    "fct_sales": ("order_id",),
    "fct_order_items": ("order_id", "item_sequence"),
    "mart_monthly_sales": ("year_month",),
    "mart_product_sales": ("product_category",),
    "analytics_customer_rfm": ("customer_unique_id",),
    "analytics_monthly_revenue": ("year_month",),
    "analytics_customer_risk_scoring": ("customer_unique_id",),
    "analytics_product_performance": ("product_sk",),
}


class LazyTables(Mapping):
    """Tables by name, each built by its loader on first use.

    A loader returning None marks the table as absent. Queries that need one
    table never pay for reading or planning the others.
    """

    def __init__(self, loaders: dict[str, Callable[[], DataFrame | None]]):
        self._loaders = loaders
        self._done: dict[str, DataFrame | None] = {}

    def _get(self, name: str) -> DataFrame | None:
        if name not in self._done:
            self._done[name] = self._loaders[name]() if name in self._loaders else None
        return self._done[name]

    def __getitem__(self, name: str) -> DataFrame:
        df = self._get(name)
        if df is None:
            raise KeyError(name)
        return df

    def __contains__(self, name: object) -> bool:
        return isinstance(name, str) and self._get(name) is not None

    def __iter__(self) -> Iterator[str]:
        return (n for n in self._loaders if n in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def lazy_raw(spark: SparkSession, source_dir: str) -> LazyTables:
    """Raw tables under ``source_dir``, read on first use; a missing one is absent."""

    def loader(name: str) -> Callable[[], DataFrame | None]:
        def load() -> DataFrame | None:
            try:
                return read_raw_table(spark, source_dir, name)
            except AnalysisException as err:
                if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                    return None
                raise

        return load

    return LazyTables({name: loader(name) for name in RAW_TABLES})


def lazy_staged(raw: Mapping[str, DataFrame], params: RunParams) -> LazyTables:
    """Staged tables cleaned from ``raw`` on first use."""

    def loader(staged_name: str, raw_name: str) -> Callable[[], DataFrame | None]:
        def build() -> DataFrame | None:
            return staging.STAGERS[staged_name](raw[raw_name], params) if raw_name in raw else None

        return build

    return LazyTables({s: loader(s, r) for s, r in staging.STAGED_FROM_RAW.items()})


class Model:
    """Staged inputs plus every derived table of one run, built on demand."""

    def __init__(
        self,
        staged: Mapping[str, DataFrame],
        params: RunParams = RunParams(),
        raw: Mapping | None = None,
        number_customers: bool = True,
    ):
        self.number_customers = number_customers
        self.staged = staged
        self.params = params
        self.raw = raw or {}

    @classmethod
    def from_raw(
        cls, spark: SparkSession, source_dir: str, params: RunParams = RunParams(), number_customers: bool = True
    ) -> Model:
        raw = lazy_raw(spark, source_dir)
        return cls(lazy_staged(raw, params), params, raw, number_customers)

    @classmethod
    def from_raw_frames(cls, raw: Mapping[str, DataFrame], params: RunParams = RunParams()) -> Model:
        """Model over raw frames already loaded (for example from another source format)."""
        return cls(lazy_staged(raw, params), params, raw)

    @classmethod
    def from_staged(cls, staged: dict[str, DataFrame], params: RunParams = RunParams()) -> Model:
        return cls(staged, params)

    # staged tables
    @property
    def stg_orders(self) -> DataFrame:
        return self.staged["stg_orders"]

    @property
    def stg_customers(self) -> DataFrame:
        return self.staged["stg_customers"]

    @property
    def stg_order_items(self) -> DataFrame:
        return self.staged["stg_order_items"]

    @property
    def stg_products(self) -> DataFrame:
        return self.staged["stg_products"]

    @property
    def stg_category_translation(self) -> DataFrame:
        return self.staged["stg_category_translation"]

    # dimensions and facts
    @cached_property
    def activity(self) -> DataFrame:
        return warehouse.customer_activity(
            self.stg_customers, self.stg_orders, self.stg_order_items, self.params, self.number_customers
        )

    @cached_property
    def dim_customers(self) -> DataFrame:
        return warehouse.dim_customers(self.activity)

    @cached_property
    def product_categories(self) -> DataFrame:
        return warehouse.product_categories(self.stg_products, self.stg_category_translation)

    @cached_property
    def dim_products(self) -> DataFrame:
        return warehouse.dim_products(self.product_categories)

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.dim_date(self.stg_orders)

    @cached_property
    def sales_rows(self) -> DataFrame:
        return warehouse.sales_rows(self.stg_orders, self.stg_order_items, self.stg_customers)

    @cached_property
    def fct_sales(self) -> DataFrame:
        return warehouse.fct_sales(self.stg_orders, self.stg_order_items, self.dim_customers)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return warehouse.fct_order_items(self.stg_order_items, self.dim_products)

    # marts and analytics
    @cached_property
    def mart_monthly_sales(self) -> DataFrame:
        return marts.monthly_sales(self.sales_rows)

    @property
    def analytics_monthly_revenue(self) -> DataFrame:
        return self.mart_monthly_sales

    @cached_property
    def mart_product_sales(self) -> DataFrame:
        return marts.product_sales(self.stg_order_items, self.product_categories)

    @cached_property
    def analytics_product_performance(self) -> DataFrame:
        return marts.product_performance(self.stg_order_items, self.dim_products)

    @cached_property
    def rfm_base(self) -> DataFrame:
        return customers.rfm_base(self.activity, self.params)

    @cached_property
    def rfm_tiles(self) -> DataFrame:
        return customers.rfm_quintiles(self.rfm_base, self.params.quintiles)

    @cached_property
    def analytics_customer_rfm(self) -> DataFrame:
        return customers.score_rfm(self.rfm_tiles, tiles=self.params.quintiles)

    @cached_property
    def rfm_five_is_best(self) -> DataFrame:
        return customers.score_rfm(self.rfm_tiles, five_is_best=True, tiles=self.params.quintiles)

    @cached_property
    def analytics_customer_risk_scoring(self) -> DataFrame:
        return customers.risk_scoring(self.dim_customers, self.params)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def prepare(self, levels=DERIVED_LEVELS) -> Model:
        """Build every derived table now, the tables of one level side by side.

        Building numbers the surrogate keys (each a Spark job); later uses
        of the tables only read their checkpoints.
        """
        for level in levels:
            run_concurrently([lambda name=name: self.table(name) for name in level])
        return self
