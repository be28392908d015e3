"""Configuration of the built-in task: monthly slaughter counts by Brazilian state, plant and species."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.config import FeatureSet, SourceSpec, TaskConfig
from panelcast.operators.cleaning import classify_and_normalize, parse_columns
from panelcast.operators.panel import count_by_key

# Species in rule order, mapped to the animal label substrings that match them. Accent-sensitive.
SPECIES_KEYWORDS = {
    "BOVINOS": ("BOVINO", "NOVILHO", "VACA", "VITELO"),
    "SUÍNOS": ("SUINO", "LEITAO", "SUÍNA"),
    "AVES": ("AVE", "FRANGO", "GALINHA", "PERU", "AVESTRUZ"),
}

# Column name for each species in wide-format tables.
SPECIES_COLUMNS = {"BOVINOS": "bovinos", "SUÍNOS": "suinos", "AVES": "aves"}

# Header aliases found in published slaughter files, in priority order.
SLAUGHTER_HEADERS = {
    "period": ("MÊS/ANO", "MES_ANO"),
    "geo": ("UF", "UF_PROCEDENCIA"),
    "label": ("ANIMAL", "CATEGORIA"),
    "quantity": ("QUANTIDADE", "QTD"),
}

# Fertilizer registry columns, mapped to their source file headers.
FERTILIZER_HEADERS = {
    "uf": "UNIDADE_DA_FEDERACAO",
    "status": "STATUS_DO_REGISTRO",
    "firm": "RAZÃO SOCIAL",
    "registration": "NR.REGISTRO",
    "town": "MUNICÍPIO",
    "remark": "OBS",
}

ACTIVE_STATUS = "ATIVO"
DEFAULT_SELECTION = {"geo": "MT", "category": "BOVINOS"}

STATE_KEYS = ("geo", "category")
PLANT_KEYS = ("geo", "plant_id", "category")

SLAUGHTER = TaskConfig(
    name="abate_animais",
    table="slaughter_reports",
    dataset="slaughter",
    aliases=SLAUGHTER_HEADERS,
    series_keys=PLANT_KEYS,
    optional_keys=("plant_id",),
    required_keys=("category",),
    keywords=SPECIES_KEYWORDS,
    hook=classify_and_normalize,
    id_columns=("report_id", "plant_id"),
)

FACT_COLUMNS = ("report_id", "period", "geo", "plant_id", "category", "quantity")
SITE_COUNTS = ("n_sites", "n_active_sites")
INDICATOR_TABLES = ("economic_indicators", "commodity_prices")


def _cast_slaughter_columns(reports: DataFrame) -> DataFrame:
    return parse_columns(reports, SLAUGHTER)


def _count_plants(plants: DataFrame) -> DataFrame:
    return count_by_key(plants, "geo", "n_sites")


def _count_active_sites(sites: DataFrame) -> DataFrame:
    return count_by_key(
        sites.filter(col("status") == ACTIVE_STATUS), "geo", "n_active_sites"
    )


MASTER_SOURCES = (
    SourceSpec(
        table=SLAUGHTER.table,
        dataset=SLAUGHTER.dataset,
        renames={
            "MES_ANO": "period",
            "UF_PROCEDENCIA": "geo",
            "CATEGORIA": "label",
            "QTD": "quantity",
        },
        hook=_cast_slaughter_columns,
    ),
    SourceSpec(
        table="inspected_plants",
        dataset="plants",
        renames={"UF": "geo"},
        hook=_count_plants,
        join_keys=("geo",),
        counts=("n_sites",),
    ),
    SourceSpec(
        table="fertilizer_sites",
        dataset="fertilizer",
        renames={"UNIDADE_DA_FEDERACAO": "geo", "STATUS_DO_REGISTRO": "status"},
        hook=_count_active_sites,
        join_keys=("geo",),
        counts=("n_active_sites",),
    ),
)

# Features for per-series models. Keys are constant within a series, so none are one-hot encoded.
BASIC_FEATURES = SLAUGHTER.features
ANNUAL_FEATURES = FeatureSet(calendar=("year",), lags=(1,), months_per_step=12)

# Features for pooled models trained across all series.
POINT_FEATURES = FeatureSet(
    statics=SITE_COUNTS,
    calendar=("month", "quarter"),
    means=(3,),
    deviations=(3,),
    flags=STATE_KEYS,
    forecast_by_calendar=True,
)
INTERVAL_FEATURES = FeatureSet(
    statics=SITE_COUNTS, calendar=("month", "quarter"), means=(3, 6), flags=STATE_KEYS
)
