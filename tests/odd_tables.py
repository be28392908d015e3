"""Synthetic edge-case rows that are appended to a copy of the input tables for testing."""

from __future__ import annotations

import gzip
import math
import random
from datetime import date, datetime, timedelta
from itertools import count, product
from pathlib import Path

import pyarrow as pa

from tests.support import month, read_input, write_inputs

_NOON = datetime(2024, 5, 17, 12)
_HEADER = "MES_ANO;UF_PROCEDENCIA;CATEGORIA;QTD"


def _make_reports() -> list[tuple]:
    ids = count(90_000_000)

    def make_report(
        plant,
        period="03/2020",
        state="MT",
        label="Vaca",
        head_count="7",
        note=None,
        timestamp=_NOON,
    ):
        return next(ids), period, state, plant, label, head_count, note, timestamp

    def make_series(plant, values):
        periods = (month(2019, month_number) for month_number in count(1))
        return [
            make_report(plant, f"{period.month}/{period.year}", head_count=str(value))
            for period, value in zip(periods, values)
            if value is not None
        ]

    periods = [
        "1/1677",
        "1/2262",
        "001/2020",
        "0/2020",
        "01/2020\n",
        "٠١/٢٠٢٠",
        "1/+202",
        "",
        None,
    ]
    states = [" mt ", "\t", "", None, "m t", 'a,"b', "a\nb", "ALL", "é", "\\N"]
    labels = ["vaca e frango", "Suína", "LEITÃO", "leitao ou bovino", "", " ", None]
    head_counts = [
        "1.",
        ".5",
        "-0",
        "+1e2",
        "1e999",
        "Infinity",
        "0x1F",
        "1_0",
        " 12\t",
        "١٢",
        None,
    ]
    duplicate_row = make_report(9001, note="")
    return [
        *(make_report(9001, period=text) for text in periods),
        *(make_report(9001, state=text) for text in states),
        *(make_report(9001, label=text) for text in labels),
        *(make_report(9001, head_count=text) for text in head_counts),
        make_report(None),
        make_report(-5),
        make_report(9002, head_count="NA"),
        *make_series(9003, [0.1] * 66),
        *make_series(9004, [0] * 66),
        *make_series(9005, range(10, 670, 10)),
        *make_series(9006, [5, None, None, 9, 4, None] * 11),
        *make_series(9007, range(12)),
        *make_series(9008, [3, 8] * 6 + [5]),
        *make_series(
            9009, [50 + 7 * (i % 5) for i in range(50)] + [None] * 14 + [61, 64]
        ),
        *[duplicate_row] * 2_000,
        (*duplicate_row[:6], None, _NOON),
        (*duplicate_row[:5], None, "", _NOON),
        (*duplicate_row[:7], _NOON - timedelta(days=400)),
        make_report(9001, timestamp=datetime(2024, 1, 1)),
    ]


def _make_files() -> list[tuple]:
    valid_csv = f"{_HEADER}\n3/2020;mt;Suína;4\n".encode("latin-1")
    csv_payloads = [
        b"",
        b"\r\n\n",
        b"\xef\xbb\xbf",
        b"\xef\xbb\xbf" + valid_csv,
        b"\r\n\n" + valid_csv.replace(b"\n", b"\r\n\r\n").rstrip(),
        _HEADER.encode(),
        f'{_HEADER}\n1/2020;MT;Vaca;1;\n1/2020;MT\n""\n;;;\n'.encode(),
        f'{_HEADER}\n1/2020;"NA";"Va""ca;\nave";"2"\n'.encode(),
        f'{_HEADER}\n1/2020;MT;Vaca 5" alta;3\n1/2020;MT;Ave\rleve;3\n \n'.encode(),
        b"qtd;UF;;NA;uf ;Animal;mes_ano; QTD\n1;SP;;;RJ;Peru;2/2021;9\n",
        f"{_HEADER};QTD\n1/2020;MT;Vaca;1;2\n".encode(),
        b'"a,b","c""d"\n1,"x;y"\n-2,1e3\n',
        f'{_HEADER}\n1/2020;MT;"{"vaca " * 60_000}";5\n'.encode(),
    ]
    gzip_payloads = [
        b"",
        valid_csv,
        gzip.compress(b""),
        gzip.compress(valid_csv)[:-5],
        gzip.compress(valid_csv) * 2,
    ]
    fields = [
        "",
        "x",
        " 1 ",
        "NA",
        "é",
        '"q;,"',
        '"a""b"',
        '"l\r\nm"',
        '""',
        'i"n',
        "2.5",
        "\\",
    ]
    rng = random.Random(7)
    for delimiter, line_end, encoding in product(
        ";,", ("\n", "\r\n"), ("utf-8", "latin-1")
    ):
        lines = [
            delimiter.join(rng.choices(fields, k=rng.randint(1, 4))) for _ in range(60)
        ]
        csv_payloads.append(
            line_end.join([delimiter.join("abc"), *lines]).encode(encoding)
        )
    files = [("odd.csv", data) for data in csv_payloads] + [
        ("odd.csv.gz", data) for data in gzip_payloads
    ]
    return [
        (900_000 + i, "slaughter", name, _NOON, data)
        for i, (name, data) in enumerate(files)
    ]


def _make_requests() -> list[tuple]:
    scenarios = [
        *(
            ("MT", plant, "BOVINOS")
            for plant in (9002, 9003, 9005, 9005, 9007, 9008, 1)
        ),
        (None, None, None),
        ("MT", None, None),
        ("M'T", None, "BOVINOS"),
        ("mt", None, "BOVINOS"),
    ]
    return [(900_000 + i, *scenario, _NOON) for i, scenario in enumerate(scenarios)]


def _make_forecasts() -> list[tuple]:
    def make_run(run_id, model, plant, quantiles, timestamp=_NOON):
        run_fields = (run_id, model, "MT", plant, "BOVINOS", date(2023, 12, 31))
        return [
            (*run_fields, month(2024, month_number), *quantiles, timestamp)
            for month_number in range(1, 10)
        ]

    return [
        *make_run(9_000_001, "trees", 9004, (-1.0, 0.0, 1.0)) * 2,
        *make_run(9_000_002, "trees", 9004, (5.0, 2.0, 1.0)),
        *make_run(9_000_003, "trees", 9004, (1.0, math.nan, 2.0), _NOON + timedelta(1)),
        *make_run(9_000_004, "arima", 9004, (math.inf, 2.0, None)),
        *make_run(9_000_005, "trend", 9005, (math.nan, 600.0, 700.0))[:3],
        *make_run(9_000_006, "trend", 9005, (1.0, -math.inf, 2.0)),
        *make_run(9_000_007, "Trend", 9005, (500.0, 640.0, 640.0))[3:],
    ]


def _make_trials() -> list[tuple]:
    def make_trial(
        trial_id, search_id, model, score, parent_id=None, status="COMPLETED", key=None
    ):
        return (trial_id, search_id, model, key, status, score, *[None] * 6, parent_id)

    base_id = 900_000_000
    chained_trials = [
        make_trial(base_id + i, base_id, "sequence", 1 / i, base_id + i - 1)
        for i in range(1, 12)
    ]
    return [
        *chained_trials,
        make_trial(base_id + 20, base_id + 1, "sequence", 0.1, base_id + 21),
        make_trial(base_id + 21, base_id + 1, "trees", 0.0, base_id + 20, "FAILED"),
        make_trial(base_id + 22, base_id + 2, "sequence", 0.1, base_id + 22),
        make_trial(base_id + 23, base_id + 3, "sequence", 0.1, base_id + 22),
        make_trial(base_id + 30, base_id + 4, "trees", 1.0, key="É_1"),
        make_trial(base_id + 31, base_id + 5, "trees", 2.0, key="É_1"),
        make_trial(base_id + 32, base_id + 5, "trees", 2.0, key="É_1"),
        make_trial(base_id + 33, base_id + 6, "trees", math.nan, key="É_1"),
        make_trial(
            base_id + 34, base_id + 7, "trees", 0.5, key="É_1", status="completed"
        ),
        make_trial(base_id + 35, base_id + 7, "trees", 0.5),
    ]


def _make_tuning_reports() -> list[tuple]:
    entry = (
        '{"best_score_rmse": 3, "best_params": {"max_depth": 2, "n_estimators": 40}}'
    )
    documents = [
        '{"abate_animais": {"MT_9005_BOVINOS": {}, "MT_9005_BOVINOS": %s}}' % entry,
        '{"abate_animais": {"MT_9003_BOVINOS": %s}}' % entry,
        '{"abate_animais": {"MT_9003_BOVINOS": {"best_params": {"gamma": null}}}}',
        '{"abate_animais": {"MT_9008_BOVINOS": %s}} and more' % entry,
        '{"abate_animais": {"\\u00c9": {"other": [1]}, "": {}}, "empty": {}}',
        "{'abate_animais': {'x': {}}}",
        "{}",
        "",
        None,
    ]
    return [(900_000 + i, _NOON, text) for i, text in enumerate(documents)]


def write_edge_case_tables(data_dir: str, output_dir: Path) -> str:
    """Copy the tables in ``data_dir`` to ``output_dir`` with the edge-case rows appended."""
    edge_case_rows = {
        "slaughter_reports": _make_reports(),
        "inspected_plants": [
            (None, state, None, None) for state in (" é", "é", "", None)
        ],
        "fertilizer_sites": [
            (None, "É", text, None, None) for text in ("ATIVO", "Ativo", None)
        ],
        "economic_indicators": [(date(2020, 6, 15), 9.0, math.nan)],
        "raw_files": _make_files(),
        "forecast_requests": _make_requests(),
        "issued_forecasts": _make_forecasts(),
        "search_trials": _make_trials(),
        "tuning_reports": _make_tuning_reports(),
    }
    tables = {}
    for name, rows in edge_case_rows.items():
        table = read_input(data_dir, name)
        extra_records = [dict(zip(table.schema.names, row)) for row in rows]
        tables[name] = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_records, table.schema)]
        )
    return write_inputs(output_dir, data_dir, **tables)
