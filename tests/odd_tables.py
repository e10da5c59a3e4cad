"""Build data directories with edge-case rows. All added rows, names and malformed files are synthetic."""

import hashlib
import json
import random
from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabwright.sources.tables import TABLES

FIXED_TABLES = ("main_attr_ranges", "assist_attr_ranges", "saved_models")
LARGE_ID = 2**62


def read(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet")


def write(data_dir, tables, files=1):
    """Write each table as a directory of Parquet part files and return the data directory."""
    for name, table in tables.items():
        (Path(data_dir) / f"{name}.parquet").mkdir(parents=True)
        for i in range(files):
            part = table.take(pa.array(range(i, len(table), files), pa.int64()))
            pq.write_table(
                part, Path(data_dir) / f"{name}.parquet" / f"part-{i}.parquet"
            )
    return str(data_dir)


def write_first_rows(source_dir, output_dir, num_rows, **overrides):
    tables = {name: read(source_dir, name) for name in TABLES}
    truncated = {
        name: table.slice(0, num_rows)
        for name, table in tables.items()
        if name not in FIXED_TABLES
    }
    return write(output_dir, tables | truncated | overrides)


def _edge_case_readings():
    values = [
        (None, None, None, None, None, None),
        (None, None, None, None, None, 1),
        (None, None, None, None, None, 0),
        (-1, None, 5, 1, 1, 0),
        (None, -1, 5, 1, 1, 0),
        (-50, -5, 5, None, 100, 1),
        (-50, -5, 5, None, 100, 7),
        (-51, -5, 5, 1, -3, 0),
        (-52, -5, 5, 1, None, -1),
        (-52, -5, 5, 1, None, 1),
        *[(-90, -9, 9, 1, 2, i % 2) for i in range(500)],
    ]
    rows = [
        dict(zip(TABLES["signal_readings"], (LARGE_ID + i, *row)))
        for i, row in enumerate(values)
    ]
    return [*rows, {**rows[-1], "row_id": -LARGE_ID}]


def _equipment_overrides(slot_attr):
    dates = [
        None,
        "",
        "2024-2-9T3:04:5Z",
        "2023-02-29T00:00:00Z",
        "2024-02-29T23:59:59Z",
        "2024-02-29T24:00:00Z",
        "2024-02-29T23:60:00Z",
        "2024-02-29T23:59:60Z",
        "0000-01-01T00:00:00Z",
        "0001-01-01T00:00:00Z",
        "1582-10-10T00:00:00Z",
        "1900-02-29T00:00:00Z",
        "9999-12-31T23:30:00Z",
        "2024-01-01T00:00:00Z\n",
        " 2024-01-01T00:00:00Z",
        "2024-01-01T00:00:00",
        "2024-01-01T00:00:00.5Z",
        "２０２４-01-01T00:00:00Z",
        "2024-00-01T00:00:00Z",
        "2024-01-00T00:00:00Z",
        "2024-01-01t00:00:00z",
    ]
    values = [
        None,
        "",
        "false",
        "False",
        "true",
        "-7.25",
        "7.",
        ".5",
        "+7",
        "1e3",
        " 7",
        "7\n",
        "٧",
        "NaN",
        "007",
    ]
    return [
        *({"pay_date": date} for date in dates),
        *({"agg_added_third_value": value} for value in values),
        *(
            {"main_attrs": name}
            for name in (None, "", "it's `odd` \\ ${x}", "long " * 3000)
        ),
        {"agg_added_first": "", "agg_added_second": slot_attr},
        {"agg_added_second": "", "agg_added_third": slot_attr, "pay_date": None},
        {"agg_added_first": None},
        {"agg_added_first": slot_attr + " "},
        {
            "agg_added_first": slot_attr,
            "agg_added_second": slot_attr,
            "agg_added_third": slot_attr,
        },
        {"kindid": None, "agg_added_first_value": "word"},
    ]


def _edge_case_sales(base_row, slot_attr):
    prices = [
        {"price": price} for price in (None, nan, inf, -inf, -1.0, -5.0, 0.0, -0.0)
    ]
    overrides = [*_equipment_overrides(slot_attr), *prices, *[{}] * 700]
    return [
        {**base_row, **override, "row_id": LARGE_ID + i}
        for i, override in enumerate(overrides)
    ]


def _edge_case_requests(base_row, slot_attr):
    metadata = {"received_at": datetime(2001, 1, 1, 23, 30)}
    rows = [
        {**base_row, **override, **metadata, "request_id": LARGE_ID + i}
        for i, override in enumerate(_equipment_overrides(slot_attr))
    ]
    return rows + rows[:5] + [rows[2]] * 100


def _edge_case_houses(base_row, split_only_category):
    overrides = [
        dict.fromkeys(base_row),
        *(
            {"lot_area": value, "first_flr_sf": value, "sale_price": value}
            for value in (nan, inf, -inf, None, -1.0)
        ),
        *(
            {"district": category}
            for category in (
                "",
                " ",
                "nan",
                "é",
                "é",
                "Ａ",
                "\U00020bb7",
                "a'b\\c`${d}",
            )
        ),
        {"siding": split_only_category * 500},
    ]
    return [
        {**base_row, **override, "house_id": (LARGE_ID + i) * (-1) ** i}
        for i, override in enumerate(overrides)
    ]


def _edge_case_logs():
    def make_log(
        run_id, task, epoch, phase, loss, batch_no=0, batch_rows=8, correct=None
    ):
        values = (
            run_id,
            task,
            0,
            epoch,
            phase,
            batch_no,
            datetime(2020, 1, 1),
            batch_rows,
            loss,
            correct,
        )
        return dict(zip(TABLES["batch_logs"], values))

    slowly_improving_logs = [
        make_log(-1, "equip", 2 * epoch, "valid", 1 - 6e-5 * min(epoch, 9))
        for epoch in range(400)
    ]
    return [
        *slowly_improving_logs,
        *slowly_improving_logs[:50] * 3,
        *(
            make_log(-2, "house", 1, phase, loss)
            for phase, loss in (("train", -1.0), ("valid", 4.0), ("test", 1.0))
        ),
        *(
            make_log(-2, "house", 2, "valid", loss, i)
            for i, loss in enumerate((nan, inf, -inf, None))
        ),
        make_log(-2, "house", 2, "train", 2.0),
        make_log(-2, "house", 3, "test", 2.0),
        *(
            make_log(-3, "signal", 1, "valid", 1.0, i, num_rows, 3)
            for i, num_rows in enumerate((0, -4, 5))
        ),
        make_log(-3, "signal", 1, "valid", 3.0, 3),
        make_log(-3, "house", 1, "valid", 9.0, 4),
        make_log(-4, "signal", 1, "valid", 3.0),
        make_log(-5, "signal", 1, "train", None),
    ]


def _edge_case_files(sale):
    valid_json = json.dumps(
        [
            {**sale, "agg_added_first_value": 7.5},
            {**sale, "agg_added_third_value": False},
        ],
        indent=1,
    )
    texts = {
        "signal": [
            "",
            "\r\n\n",
            "rsrp,only_here",
            *(
                "rsrp" + "".join(f"\n{i}" for i in range(count))
                for count in (1024, 2049)
            ),
            "\nispoor,snr,snr,rsrq,rsrp\r1,+2,x,-0,007\r\n\r\n1,2\n1,2,3,4,5,6\n \nNA,None,,#N/A N/A,nan\n"
            '0,1.0,1,1,1\n0, 1,1,1,1\n0,"1",1,1,1\n0,9223372036854775808,1,-9223372036854775808,١',
            "cid,rat,snr,rsrq,rsrp,ispoor\n2,1,9,-9,-90,5\n77,1,1,1,1,\n77,1,1,1,1,1\n,,,,,\n",
        ],
        "house_train": [
            "",
            'sale_price,"house_id",zoning,lot_area\r\n1e3,1,"a,""b""",.5\n5.,1,"NA",""\n1e999,1.0,"""",inf\n'
            '1,2,3,4,5\n"7","8","x,y"\n,,a"b, 3\n1,2,"' + '""ab' * 20000 + '",1d',
        ],
        "house_test": [
            "house_id,fence\n",
            "house_id,zoning,bedrooms" + "\n9, R1 ,3" * 1025,
        ],
        "equip": [
            valid_json,
            valid_json[:-1],
            valid_json + "]",
            valid_json + " x",
            "",
            " [ ] ",
            "{}",
            "null",
            "[1]",
            "[null]",
            "[[]]",
            "[{}]",
            '["{}"]',
            "[],[]",
            "[{'price': 1}]",
            '[{"price": NaN}]',
            '[{"price": 1,}]',
            '[{"price": "1", "kindid": "7", "serverid": 7.0, "sale_days": 99999999999999999999, "Price": 3,'
            ' "pay_date": 12345678.5, "main_attrs": "\\u7130 ", "repair_num": true, "note": {"price": [4]}}]',
        ],
    }
    rows = [
        (f"odd-{dataset}-{i}", dataset, text)
        for dataset in texts
        for i, text in enumerate(texts[dataset])
    ]
    rows += [
        (name, "house_test", "house_id\n1\n")
        for name in ("odd-changed", "odd-unlisted")
    ]
    files = [
        {
            "file_name": name,
            "dataset": dataset,
            "fetched_at": datetime(2020, 1, 1 + i % 28),
            "file_text": text,
        }
        for i, (name, dataset, text) in enumerate(rows)
    ]
    checksums = {
        name: hashlib.sha1(text.encode()).hexdigest() for name, _, text in rows[:-2]
    }
    checksums |= {"odd-changed": "0" * 40, "odd-missing": "1" * 40}
    return files, [
        {"file_name": name, "dataset": "signal", "published_sha1": sha1}
        for name, sha1 in checksums.items()
    ]


def write_edge_case_tables(source_dir, output_dir):
    tables = {name: read(source_dir, name) for name in TABLES}
    first_rows = {
        name: table.slice(0, 1).to_pylist()[0] for name, table in tables.items()
    }
    slot_attr = first_rows["assist_attr_ranges"]["attr"]
    slot_overrides = {
        "agg_added_first": slot_attr,
        "agg_added_second": "",
        "agg_added_third": "",
    }
    sale = {
        **first_rows["equip_sales"],
        "main_attrs": first_rows["main_attr_ranges"]["attr"],
        **slot_overrides,
    }
    files, manifest = _edge_case_files(sale)
    edge_case_rows = {
        "signal_readings": _edge_case_readings(),
        "equip_sales": _edge_case_sales(sale, slot_attr),
        "equip_requests": _edge_case_requests(sale, slot_attr),
        "house_train": _edge_case_houses(first_rows["house_train"], "train only "),
        "house_test": _edge_case_houses(first_rows["house_test"], "test only "),
        "batch_logs": _edge_case_logs(),
        "cached_files": files,
        "file_manifest": manifest,
    }
    for name, rows in edge_case_rows.items():
        table = pa.concat_tables(
            [tables[name], pa.Table.from_pylist(rows, tables[name].schema)]
        )
        tables[name] = table.take(
            random.Random(1).sample(range(len(table)), len(table))
        )
    return write(output_dir, tables, files=3)
