"""Warning-only statistical checks on decoded sales.

Two checks: amounts above the interquartile upper fence, and months whose
revenue swung by more than a threshold against the previous month present.
They report and deliver the flagged rows; they never remove data and never
stop a job.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.monthly import MONTHLY_ALERTS_SQL, monthly_alerts, monthly_totals
from tillroll.operators.quartiles import DEFAULT_K, IQR_OUTLIERS_SQL, exact_fence

log = logging.getLogger(__name__)


@dataclass
class QualityReport:
    summary: DataFrame
    outliers: DataFrame
    alerts: DataFrame


def check_sales_quality(sales: DataFrame, k: float = DEFAULT_K, threshold: float = 50.0) -> QualityReport:
    """Run both checks; ``summary`` has one row per check with its flagged-row count."""
    fence = exact_fence(sales, k)
    outliers = fence.outliers(sales)
    alerts = monthly_alerts(monthly_totals(sales), threshold)

    def counted(df: DataFrame, check: str, parameter: float) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("flagged_rows")).select(
            F.lit(check).alias("check"), F.lit(float(parameter)).alias("parameter"), "flagged_rows"
        )

    summary = counted(outliers, "amount_outliers", k).unionByName(counted(alerts, "monthly_alerts", threshold))
    if fence.iqr == 0:
        log.info("interquartile range is zero; the amount outlier check flags nothing")
    return QualityReport(summary=summary, outliers=outliers, alerts=alerts)


SALES_QUALITY_CHECKS_SQL = f"""
SELECT 'amount_outliers' AS "check", 1.5::DOUBLE AS parameter, (SELECT count(*) FROM ({IQR_OUTLIERS_SQL})) AS flagged_rows
UNION ALL
SELECT 'monthly_alerts', 50.0::DOUBLE, (SELECT count(*) FROM ({MONTHLY_ALERTS_SQL}))
"""
