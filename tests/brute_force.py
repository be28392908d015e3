"""Naive reference implementations for testing job logic that SQL cannot express."""

from __future__ import annotations

import gzip
import math
import re
import statistics
from dataclasses import dataclass, field
from datetime import date

from tests.support import later, read_input

NULL_TEXT = (
    "|#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|N/A|NA|NULL|NaN|None|n/a|nan"
    "|null"
).split("|")
ALIASES = [
    ("MÊS/ANO", "MES_ANO"),
    ("UF", "UF_PROCEDENCIA"),
    ("ANIMAL", "CATEGORIA"),
    ("QUANTIDADE", "QTD"),
]
SPECIES = {
    "AVES": "AVE|FRANGO|GALINHA|PERU",
    "SUÍNOS": "SUINO|LEITAO|SUÍNA",
    "BOVINOS": "BOVINO|NOVILHO|VACA|VITELO",
}


def split_csv(text: str, delimiter: str) -> list[list[str]]:
    """Parse CSV text one character at a time."""
    records, fields, value = [], [], ""
    position = line_start = field_start = 0
    while position <= len(text):
        char = text[position : position + 1]
        if char == '"' and position == field_start:
            position += 1
            while text[position] != '"' or text[position + 1 : position + 2] == '"':
                value += text[position]
                position += 2 if text[position] == '"' else 1
        elif char == delimiter:
            fields = [*fields, value]
            value = ""
            field_start = position + 1
        elif char in ("", "\n") or text.startswith("\r\n", position):
            if position > line_start:
                records.append([*fields, value])
            position += char == "\r"
            fields = []
            value = ""
            line_start = position + 1
            field_start = position + 1
        else:
            value += char
        position += 1
    return records


def number(text: str | None) -> float | None:
    if text is None or not re.fullmatch(r"[-+0-9.eE]+", text.strip()):
        return None
    try:
        return value if math.isfinite(value := float(text)) else None
    except ValueError:
        return None


def parse_fact(
    period: str | None, state: str | None, label: str | None, quantity: str | None
):
    match = re.fullmatch(r"([0-9]{1,2})/([0-9]{4})", period or "")
    if not match or not (1 <= int(match[1]) <= 12 and 1678 <= int(match[2]) <= 2261):
        return None
    species = [
        name
        for name, pattern in SPECIES.items()
        if re.search(pattern, (label or "").upper())
    ]
    if not species or number(quantity) is None:
        return None
    geo = (state or "").strip().upper() or None
    return date(int(match[2]), int(match[1]), 1), geo, species[0], number(quantity)


@dataclass
class DownloadedFile:
    """A downloaded file, fully parsed in memory."""

    file_id: int
    dataset: str
    name: str
    status: str
    dialect: tuple = (None, None, None)
    header: list[str] = field(default_factory=list)
    lines: list[list[str]] = field(default_factory=list)

    @classmethod
    def read(
        cls, file_id: int, dataset: str, name: str, data: bytes | None
    ) -> DownloadedFile:
        if data is None:
            return cls(file_id, dataset, name, "missing")
        try:
            data = gzip.decompress(data) if name.endswith(".gz") else data
        except (OSError, EOFError):
            return cls(file_id, dataset, name, "unreadable")
        body = data.removeprefix(b"\xef\xbb\xbf")
        if not body.strip(b"\r\n"):
            return cls(file_id, dataset, name, "empty")
        encoding = (
            "UTF-8" if body.decode(errors="replace").encode() == body else "ISO-8859-1"
        )
        text = body.decode(encoding)
        delimiter = ";" if ";" in text.lstrip("\r\n").split("\n")[0] else ","
        header, *lines = split_csv(text, delimiter)
        return cls(
            file_id,
            dataset,
            name,
            "ok",
            (len(data), encoding, delimiter),
            header,
            lines,
        )

    @property
    def records(self) -> list[list[str | None]]:
        padding = [""] * len(self.header)
        return [
            [
                None if value in NULL_TEXT else value
                for value in (line + padding)[: len(padding)]
            ]
            for line in self.lines
            if len(line) <= len(padding)
        ]

    @property
    def roles(self) -> list[int | None]:
        index_by_name = {
            name.strip().upper(): index for index, name in enumerate(self.header)
        }
        return [
            next((index_by_name[a] for a in aliases if a in index_by_name), None)
            for aliases in ALIASES
        ]

    @property
    def facts(self) -> list[tuple]:
        if self.dataset != "slaughter" or None in (column_indices := self.roles):
            return []
        parsed = (
            parse_fact(*(record[index] for index in column_indices))
            for record in self.records
        )
        return [(self.file_id, *values) for values in parsed if values]


def read_downloads(data_dir: str) -> list[DownloadedFile]:
    table = read_input(data_dir, "raw_files").drop_columns("fetched_at")
    return [DownloadedFile.read(*row.values()) for row in table.to_pylist()]


def load_stored_model(data_dir: str, name: str) -> list[list[dict]]:
    trees = read_input(data_dir, "stored_trees").to_pylist()
    return [tree["nodes"] for tree in trees if tree["model_name"] == name]


def tree_score(model: list[list[dict]], features: dict[str, float]) -> float:
    score = 0.0
    for nodes in model:
        node = nodes[0]
        while node["feature"] is not None:
            is_below = features.get(node["feature"], 0) < node["threshold"]
            node = nodes[node["yes_node" if is_below else "no_node"]]
        score += node["leaf_value"]
    return score


def build_static_features(
    geo: str, category: str, n_sites: int, n_active_sites: int
) -> dict[str, float]:
    one_hot = {f"geo_{geo}": 1, f"category_{category}": 1}
    return {"n_sites": n_sites, "n_active_sites": n_active_sites, **one_hot}


def forecast(
    model: list,
    history: dict[date, float],
    static_features: dict,
    horizon: int,
    by_calendar: bool,
) -> list[tuple[int, date, float]]:
    """Return (step, period, value) tuples, recursively appending each prediction to the history."""
    history = dict(sorted(history.items()))
    predictions = []
    for step in range(1, horizon + 1):
        period, values = later(max(history), 1), list(history.values())
        features = {
            **static_features,
            "month": period.month,
            "quarter": (period.month + 2) // 3,
            "mean_3": statistics.fmean(values[-3:]),
        }
        for lag in (1, 3, 12):
            calendar_lag_value = history.get(later(period, -lag), values[0])
            features[f"lag_{lag}"] = calendar_lag_value if by_calendar else values[-lag]
        if by_calendar:
            squared_deviations = [
                (value - features["mean_3"]) ** 2 for value in values[-3:]
            ]
            features["std_3"] = math.sqrt(
                sum(squared_deviations) / max(len(squared_deviations) - 1, 1)
            )
        else:
            features["mean_6"] = statistics.fmean(values[-6:])
        history[period] = tree_score(model, features)
        predictions.append((step, period, history[period]))
    return predictions


def band(
    models: list, history: dict[date, float], static_features: dict, horizon: int
) -> list[tuple]:
    """Return the step, period and each model's prediction, using row-based lags."""
    forecasts = [
        forecast(model, history, static_features, horizon, by_calendar=False)
        for model in models
    ]
    return [
        (*points[0][:2], *(point[2] for point in points)) for points in zip(*forecasts)
    ]


def errors(pairs: list[tuple[float, float]]) -> tuple[float, float, float]:
    """Return the MAE, RMSE and MAPE of (actual, forecast) pairs."""
    relative_errors = [
        abs((actual - predicted) / actual) for actual, predicted in pairs if actual
    ]
    return (
        statistics.fmean(abs(actual - predicted) for actual, predicted in pairs),
        statistics.fmean((actual - predicted) ** 2 for actual, predicted in pairs)
        ** 0.5,
        100 * statistics.fmean(relative_errors) if relative_errors else math.inf,
    )
