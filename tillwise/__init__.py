"""tillwise: a retail marketplace warehouse built from Spark DataFrame jobs.

Raw order, customer, order-line, product and category exports are cleaned into
staged tables, modelled as a star schema (customer, product and date dimensions,
order and order-line facts), and summarised into revenue marts, RFM customer
segments, churn-risk scores, data-quality reports and dashboard tables.

Every job is a pure DataFrame transformation so Catalyst can prune, push down
and plan the whole chain; the few steps that need a global order (surrogate
keys, quintiles) use a range-partitioned numbering instead of a one-partition
window.
"""

from tillwise.params import RunParams

__all__ = ["RunParams"]
