"""Edge-case test tables. The corrupt lines and payloads are synthetic and intentionally malformed."""

import json
import math

import numpy as np

from tests.building import (
    to_tuples,
    make_crop_record,
    make_message,
    make_rainfall_row,
    make_reading,
    make_training_frame,
)

# The last two values sort differently in code point order and UTF-16 order.
CROPS = [
    "RICE",
    "Rice",
    "WHEAT",
    "",
    'A.B `C`, "D"',
    "\uff21MARANTH",
    "\U0001f33e GRAIN",
]
STATES = ["Alpha", " ALPHA ", "alpha\t", "\u00a0Alpha", "ÉSTE", "Beta", ""]
DISTRICTS = ["North", " North", "", 'Hill, "Upper"', "Two\nLines", "#1", "back\\slash"]

_RICE = "RICE AREA (1000 ha),RICE PRODUCTION (1000 tons),RICE YIELD (Kg per ha)"


def build_edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "crop_csv_lines": _csv_lines(),
        "crop_messages": _crop_messages(),
        "crop_records": _records(),
        "crop_features": _features(),
        "rainfall_monthly": _rainfall(),
        "reading_messages": _readings(),
    }


def _csv_lines() -> list[tuple]:
    header = f"State Name,Dist Name,Year,{_RICE},RICE AREA WET (1000 ha),FODDER AREA (1000 ha)"
    valid_lines = [
        f"Alpha,Plain {n % 7},{2000 + n % 11},{n + 5},{n * n % 37 + 1},{900 + 53 * n % 400},,"
        for n in range(60)
    ]
    lines_by_file = {
        -5: [
            header,
            "Alpha,North,2000,100,200,2000,60,9",
            "Alpha,North,2000,100,200,2000,60,9",
            "",
            " ",
            ' ALPHA ,"Hill, ""Upper""", 2001.9 ,1e2, 2.5E+1 ,.5,,',
            "Beta,,2000,0,-1,Infinity,NaN,",
            'Beta,"",2002,"1,204.5",1,1,5d,',
            "Beta,Short,2003,1,1",
            'Beta,Long,2003,1,1,1,1,1,extra,"more, cells",',
            "Beta,Bad,n/a,1,1,1,1,1",
            "Beta,Huge,99999999999,1,1,1,1,1",
            "Beta,back\\slash\tand tab,2004,0x10,1,1,2,1",
            header,
        ],
        2: [
            f'Year,null,"State Name",Dist Name,{_RICE},Year',
            "1,x,ÉSTE,Île,1,2,3,2005",
            "2006,x,ÉSTE,Île,1,2,3",
            "1,x,a,b,1,2,3,7,8",
        ],
        3: ["State Name,Dist Name,Year,Hops Area (1000 ha)", "Alpha,North,2000,1"],
        4: [header],
        5: [_RICE, "1,2,3"],
        6: ["null", "a,b"],
        1 << 50: [header, *valid_lines],
    }
    rows = [
        (file_id, line_no, text)
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines)
    ]
    return [*rows, (7, 3, "Alpha,Headless,2000,1,1,1")]


def _crop_messages() -> list[tuple]:
    original = make_crop_record(RICE=("1", "2", "3"), WHEAT=("4", "5", "6"))
    updated = make_crop_record(" ALPHA ", RICE=("1", "2", "4"))
    overrides_json = json.dumps(make_crop_record(year="2009", RICE=("8", "9", "9")))
    valid_records = [
        make_crop_record(
            district=f"Plain {n % 7}",
            year=2000 + n % 11,
            RICE=(n + 5, n * n % 37, 53 * n % 400),
        )
        for n in range(60)
    ]
    payloads = [
        original,
        original,
        updated,
        updated,
        original,
        make_crop_record(RICE=("NA", "2", "3"), WHEAT=("4", "5", "6"))
        | {"WHEAT AREA WET (1000 ha)": "9"},
        make_crop_record(
            district="", year=" 2001.0 ", RICE=(1, 2.5, -1), OATS=("0", "0", "0")
        ),
        make_crop_record(district=None, RICE=("1", "2", "3")),
        make_crop_record(state=None, RICE=("1", "2", "3")),
        make_crop_record(year="", RICE=("1", "2", "3")),
        make_crop_record(
            year="2002",
            RICE=("1", " ", "3"),
            WHEAT=("1", "2", "NaN"),
            OATS=("1", None, "3"),
            RYE=("1",),
        ),
        make_crop_record(year=2003, RICE=("Infinity", "1e3", "3"))
        | {"null": ["a", "b"], "AREA SOWN (1000 ha)": "1"},
        '{"Year": "1", "RICE AREA (1000 ha)": "7", ' + overrides_json[1:],
        *valid_records,
        "{}",
        "",
        None,
        None,
        "[1, 2]",
        "null",
        '{"State Name": "Alp',
        b'{"State Name": "\xff"}',
    ]
    return [
        make_message(3_000_000 * i - 7, payload, -i)
        for i, payload in enumerate(payloads)
    ]


def _records() -> list[tuple]:
    rng = np.random.default_rng(1)

    def choose(values):
        return values[rng.integers(len(values))]

    measures = [
        1.0,
        2.0,
        2.0,
        50.0,
        300.5,
        1000.0,
        1000.0,
        0.0,
        -1.0,
        math.inf,
        -math.inf,
    ]
    random_rows = [
        (
            choose(STATES),
            choose(DISTRICTS),
            choose(range(1999, 2004)),
            choose(CROPS),
            *(choose(measures) for _ in range(3)),
        )
        for _ in range(900)
    ]
    yields = [300.0, 400.0, 1500.0, 1500.0, 1600.0, 1700.0, 9e4]
    series_rows = [
        (state, district, year, crop, choose([10.0, 20.0]), 30.0, choose(yields))
        for state in ("Alpha", "ALPHA", "Beta")
        for district in DISTRICTS[:3]
        for crop in CROPS[:3]
        for year in range(1995, 2012)
        if rng.random() < 0.8
    ]
    constant_rows = [
        ("Gamma", "Flat", year, "RICE", 1.0, 0.1, 100.1) for year in range(2000, 2012)
    ]
    year_gap_rows = [
        ("Beta", "Gap", year, "RICE", 1.0, 1.0, 1000.0 + year) for year in (-3, 20_500)
    ]
    redelivered_rows = [("Alpha", "Plain 1", 2001, "RICE", 6.0, 1.0, 53.0)]
    return (
        random_rows
        + series_rows
        + series_rows[:50]
        + constant_rows
        + year_gap_rows
        + redelivered_rows
    )


def _features() -> list[tuple]:
    df = make_training_frame(420, crops=[*CROPS, "RICE", "RICE"])
    df.loc[:4, "yield"] = [0.0, -1.0, math.inf, 9e4, 8e4]
    df.loc[5:6, "area"] = [math.inf, -1.0]
    df.loc[7:9, "soil_moisture_index"] = [-math.inf, -0.1, 0.25]
    rows = to_tuples(df)
    duplicate_feature_rows = [(*rows[20][:-1], 1000.0 + i % 40) for i in range(150)]
    rare_crop_rows = [
        ("beta", "Only", 2011, "RARE", 1.0, 1.0, 900.0, 500.0, 0.5, 0.5, 700.0)
    ]
    return rows + rows[10:40] + duplicate_feature_rows + rare_crop_rows


def _rainfall() -> list[tuple]:
    valid_rows = [
        make_rainfall_row(
            state,
            str(year),
            (str(year * 37 % 500), "100", " 50.5 ", "1e1"),
            str(900 + year * 91 % 700),
        )
        for state in ("alpha ", "BETA")
        for year in range(1996, 2012)
    ]
    return [
        *valid_rows,
        *(make_rainfall_row("Gamma", f"{year}.0") for year in range(2000, 2012)),
        valid_rows[4],
        make_rainfall_row("Beta", "2000", annual=None),
        make_rainfall_row("éste", "2000", ("NA", "1", "1", "1")),
        make_rainfall_row("éste", "2001", ("-99.9", "1", "1", "1")),
        make_rainfall_row("éste", "2002", annual="NaN"),
        make_rainfall_row("alpha\t", "2000*"),
        make_rainfall_row(None, "2015"),
        make_rainfall_row("Alpha", None),
    ]


def _readings() -> list[tuple]:
    payloads = [
        make_reading(),
        make_reading(),
        make_reading(crop="WHEAT", area=5, production=1),
        make_reading(crop="rice", area=9000.0),
        make_reading(crop=None),
        make_reading(crop="", production=-50.0),
        make_reading(crop=7),
        make_reading(year=2000, area=80.0, production=130.0),
        make_reading(AREA=1, device={"area": "x"}),
        make_reading(year="2020"),
        make_reading(year=2020.5),
        make_reading(year=2**31),
        make_reading(area="5.5"),
        make_reading(area=math.nan),
        make_reading(area=None),
        "{}",
        "",
        None,
        "42",
        '{"year": 2020, "cr',
        b"\xff\xfe",
    ]
    minutes = [
        0,
        10,
        20.0001,
        29,
        59.999,
        60,
        -1500,
        61,
        1439.9,
        1440,
        1445,
        30,
        1449,
        1455,
        200,
    ]
    return [
        make_message(
            (i - 5) * 40_000 + (i > 30) * 2**45, payload, minutes[i % len(minutes)]
        )
        for i, payload in enumerate(payloads * 2)
    ]
