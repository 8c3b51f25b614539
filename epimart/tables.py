"""Declared schemas of the stored tables. No job infers a schema from data."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.vocabulary import (
    AGE_GROUP,
    CODE,
    DEATHS,
    DISEASE,
    MEASURES,
    MONTH,
    MORTALITY_RATE,
    REGION_NAME,
    PROVINCE_CODE,
    PROVINCE_NAME,
    RANK,
    RECOVERED,
    RECOVERY_RATE,
    SEX,
    SUCCESSES,
    SUSPECTS,
    TOTAL_CASES,
    TOTAL_DEATHS,
    TOTAL_RECOVERED,
    TREATED,
    YEAR,
)

AUDIT_COLUMNS = ("created_at", "updated_at")

# Wide enough that an out-of-range rate is stored and flagged by data quality checks instead of failing a load.
RATE = "decimal(18,2)"


@dataclass(frozen=True, eq=False, kw_only=True)
class Table:
    """Schema and storage settings for a table.

    Attributes:
        columns: SQL type of each column, in order.
        defaults: default SQL expression for each column that a load may omit. Audit columns need no
            entry: they default to the load timestamp.
        partition_by: optional partition column.
        serial: optional surrogate key column, assigned an unused positive id on write.
        counter: optional id column that is populated by the loads and whose high-water mark is tracked.
        merged_by: SQL aggregate for each value column, which makes the table a changelog. On read, rows
            are grouped by all other columns and merged. The aggregates must be safe to reapply.
        shown_if: SQL predicate on the merged row. A change that makes it fail retracts the row.
        file_format: "parquet", or "csv" for a human-readable export.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    serial: str | None = None
    counter: str | None = None
    merged_by: Mapping[str, str] = field(default_factory=dict)
    shown_if: str = "true"
    file_format: str = "parquet"

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def merge(self, df: DataFrame) -> DataFrame:
        """Aggregate a changelog to one row per key. For other tables, return `df` unchanged."""
        if not self.merged_by:
            return df
        key_columns = (name for name in self.columns if name not in self.merged_by)
        agg_exprs = (
            F.expr(aggregate).alias(name) for name, aggregate in self.merged_by.items()
        )
        return df.groupBy(*key_columns).agg(*agg_exprs).select(*self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast `df` to this table's schema, filling missing columns with defaults."""
        defaults = {**dict.fromkeys(AUDIT_COLUMNS, "localtimestamp()"), **self.defaults}
        column_exprs = defaults | {name: name for name in df.columns}
        missing = [name for name in self.columns if name not in column_exprs]
        if missing:
            raise ValueError(
                f"Rows for {self.name} lack columns that have no default: {missing}"
            )
        return df.selectExpr(
            *(
                f"CAST({column_exprs[name]} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class RawTable(Table):
    """A table of reports as published: one count per row, optionally broken down by sex or disease."""

    count: str
    category: str | None


def _raw_table(
    name: str, count_column: str, category_column: str | None = None
) -> RawTable:
    columns = {
        "id": "bigint",
        PROVINCE_CODE: "string",
        PROVINCE_NAME: "string",
        CODE: "string",
        REGION_NAME: "string",
        **({category_column: "string"} if category_column else {}),
        count_column: "int",
        "satuan": "string",
        YEAR: "int",
    }
    return RawTable(
        layer="raw",
        name=name,
        columns=columns,
        count=count_column,
        category=category_column,
    )


RAW_CASES = _raw_table("raw_cases", "jumlah_kasus", SEX)
RAW_TREATED = _raw_table("raw_treated", "jumlah_pengobatan", SEX)
RAW_RECOVERED = _raw_table("raw_recovered", "jumlah_kesembuhan", SEX)
RAW_SUCCESSES = _raw_table("raw_successes", "jumlah_keberhasilan_pengobatan", SEX)
RAW_SUSPECTS = _raw_table("raw_suspects", "jumlah_terduga")
RAW_DEATHS = _raw_table("raw_deaths", "jumlah_kematian")
RAW_CHILDREN = _raw_table("raw_children", "jumlah_anak")
RAW_CASE_TOTALS = _raw_table("raw_case_totals", "jumlah_kasus")
RAW_DISEASES = _raw_table("raw_diseases", "jumlah_kasus", DISEASE)

# The fact measure that each raw table populates for adult rows, in addition to the case count.
CARE_MEASURES = {
    RAW_TREATED: TREATED,
    RAW_RECOVERED: RECOVERED,
    RAW_SUCCESSES: SUCCESSES,
    RAW_SUSPECTS: SUSPECTS,
    RAW_DEATHS: DEATHS,
}
FACT_SOURCES = (RAW_CASES, *CARE_MEASURES, RAW_CHILDREN)
RAW_TABLES = (*FACT_SOURCES, RAW_CASE_TOTALS, RAW_DISEASES)

# Indonesian aliases for the raw tables, used by analysts in reports and SQL.
LOCAL_NAMES = {
    "raw_cases": "kasus_tuberkulosis",
    "raw_treated": "pengobatan",
    "raw_recovered": "kesembuhan_terkonfirmasi",
    "raw_successes": "keberhasilan_pengobatan",
    "raw_suspects": "terduga",
    "raw_deaths": "kematian",
    "raw_children": "tuberkulosis_anak",
    "raw_case_totals": "kasus_penyakit_tuberkulosis",
    "raw_diseases": "jenis_penyakit",
}

# Inputs that are applied to the warehouse but not persisted in it.
CASE_RELEASE = _raw_table("raw_cases_next", "jumlah_kasus", SEX)
CSV_LINES = Table(
    layer="raw",
    name="csv_lines",
    columns={
        "file_id": "bigint",
        "line_no": "int",
        "target_table": "string",
        "file_name": "string",
        "sent_at": "timestamp_ntz",
        "line_text": "string",
    },
)

DIM_REGION = Table(
    layer="staging",
    name="dim_wilayah",
    columns={
        "wilayah_id": "bigint",
        PROVINCE_CODE: "string",
        PROVINCE_NAME: "string",
        CODE: "string",
        REGION_NAME: "string",
    },
    counter="wilayah_id",
)
DIM_TIME = Table(
    layer="staging",
    name="dim_waktu",
    columns={"waktu_id": "bigint", YEAR: "int", "kuartal": "int", "semester": "int"},
    counter="waktu_id",
)
DIM_DEMOGRAPHY = Table(
    layer="staging",
    name="dim_demografi",
    columns={"demografi_id": "bigint", SEX: "string", AGE_GROUP: "string"},
)
FACT = Table(
    layer="staging",
    name="fact_tuberkulosis",
    columns={
        "tb_id": "bigint",
        "wilayah_id": "bigint",
        "waktu_id": "bigint",
        "demografi_id": "bigint",
        **dict.fromkeys(MEASURES, "bigint"),
        "created_at": "timestamp_ntz",
    },
    defaults=dict.fromkeys(MEASURES, "0"),
    partition_by="waktu_id",
    serial="tb_id",
)
DIMENSION_IDS = {
    DIM_REGION: "wilayah_id",
    DIM_TIME: "waktu_id",
    DIM_DEMOGRAPHY: "demografi_id",
}
STAR_TABLES = (*DIMENSION_IDS, FACT)

REGION_MART = Table(
    layer="analytics",
    name="tb_by_region",
    columns={
        "region_id": "bigint",
        CODE: "string",
        REGION_NAME: "string",
        YEAR: "int",
        TOTAL_CASES: "bigint",
        TOTAL_RECOVERED: "bigint",
        TOTAL_DEATHS: "bigint",
        RECOVERY_RATE: RATE,
        MORTALITY_RATE: RATE,
        RANK: "int",
        "created_at": "timestamp_ntz",
    },
    partition_by=YEAR,
    counter="region_id",
)
GENDER_MART = Table(
    layer="analytics",
    name="tb_by_gender",
    columns={
        "gender_id": "bigint",
        SEX: "string",
        YEAR: "int",
        TOTAL_CASES: "bigint",
        TOTAL_RECOVERED: "bigint",
        "persentase_kasus": RATE,
        "persentase_sembuh": RATE,
        "created_at": "timestamp_ntz",
    },
)
KPI_MART = Table(
    layer="analytics",
    name="tb_kpi_dashboard",
    columns={
        "kpi_id": "bigint",
        "metric_name": "string",
        "metric_value": "decimal(18,2)",
        "target_value": "decimal(18,2)",
        "achievement_rate": RATE,
        "periode": "string",
        "status": "string",
        "updated_at": "timestamp_ntz",
    },
)
BURDEN_MART = Table(
    layer="analytics",
    name="tb_high_burden_areas",
    columns={
        "burden_id": "bigint",
        CODE: "string",
        REGION_NAME: "string",
        YEAR: "int",
        "incidence_rate": RATE,
        "population_estimate": "bigint",
        "burden_category": "string",
        "priority_level": "int",
        "created_at": "timestamp_ntz",
    },
)
AGE_MART = Table(
    layer="analytics",
    name="tb_by_age",
    columns={
        "age_id": "bigint",
        AGE_GROUP: "string",
        YEAR: "int",
        TOTAL_CASES: "bigint",
        "persentase_kasus": RATE,
        "created_at": "timestamp_ntz",
    },
)
MART_TABLES = (REGION_MART, GENDER_MART, KPI_MART, BURDEN_MART, AGE_MART)

TREND_MART = Table(
    layer="analytics",
    name="tb_trend",
    columns={
        "trend_id": "bigint",
        CODE: "string",
        YEAR: "int",
        MONTH: "int",
        TOTAL_CASES: "bigint",
        TOTAL_RECOVERED: "bigint",
        "mom_growth_rate": RATE,
        "yoy_growth_rate": RATE,
        "created_at": "timestamp_ntz",
    },
    serial="trend_id",
)
