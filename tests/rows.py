"""Helpers for writing small raw test files. All trips and zones are synthetic."""

import math
import random
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIME = pa.timestamp("us")
INT = pa.int64()
REAL = pa.float64()
TEXT = pa.string()


def _yellow_schema(count_type):
    return {
        "file_month": pa.date32(),
        "vendorid": INT,
        "tpep_pickup_datetime": TIME,
        "tpep_dropoff_datetime": TIME,
        "passenger_count": count_type,
        "trip_distance": REAL,
        "ratecodeid": count_type,
        "store_and_fwd_flag": TEXT,
        "pulocationid": INT,
        "dolocationid": INT,
        "payment_type": INT,
        "fare_amount": REAL,
        "extra": REAL,
        "tip_amount": REAL,
        "tolls_amount": REAL,
        "total_amount": REAL,
        "congestion_surcharge": REAL,
    }


_RIDESHARE_SCHEMA = {
    "hvfhs_license_num": TEXT,
    "dispatching_base_num": TEXT,
    "request_datetime": TIME,
    "pickup_datetime": TIME,
    "dropoff_datetime": TIME,
    "pulocationid": INT,
    "dolocationid": INT,
    "trip_miles": REAL,
    "base_passenger_fare": REAL,
    "tolls": REAL,
    "congestion_surcharge": REAL,
    "tips": REAL,
    "driver_pay": REAL,
    "shared_request_flag": TEXT,
}

SCHEMAS = {
    "yellow_older": _yellow_schema(REAL),
    "yellow_newer": _yellow_schema(INT) | {"airport_fee": REAL},
    "rideshare_trips": {"file_month": pa.date32()} | _RIDESHARE_SCHEMA,
    "rideshare_reissued": {"file_month": pa.date32(), "revision": pa.int32()}
    | _RIDESHARE_SCHEMA,
}

ZONES = [
    (1, "Harbour", "Quay", "Core"),
    (2, "Uplands", 'Mill, "Old" side', "Outer"),
    (3, "Uplands", " Padded ", "Airport"),
    (4, "N/A", None, "N/A"),
    (5, None, "Côte Süd", None),
    (6, "UPLANDS", "Quay", "Outer"),
    (7, "", "Two\nlines", "Core"),
    (8, "Harbour", "Never visited", "Core"),
]


@dataclass(frozen=True)
class Trip:
    """A raw row for either feed. ``file`` defaults to the pickup month, and ``minutes=None`` gives a null drop-off."""

    pickup: str | None
    origin: int | None = 1
    destination: int | None = 2
    minutes: float | None = 10
    miles: float | None = 2.0
    fare: float | None = 10.0
    tip: float | None = 0.0
    file: str | None = None
    revision: int = 2
    passengers: float | None = 1
    payment: int | None = 1
    licence: str | None = "RS1"
    wait: float | None = 5
    pay: float | None = 7.0
    shared: str | None = "N"
    base: str | None = "B1"
    vendor: int | None = 1
    sent_late: str | None = "N"
    tolls: float | None = 0.0
    surcharge: float | None = 0.0

    @property
    def pickup_time(self):
        return self.pickup and datetime.fromisoformat(self.pickup)

    @property
    def dropoff_time(self):
        return (
            None
            if None in (self.pickup, self.minutes)
            else self.pickup_time + timedelta(minutes=self.minutes)
        )

    @property
    def request_time(self):
        return (
            None
            if None in (self.pickup, self.wait)
            else self.pickup_time - timedelta(minutes=self.wait)
        )

    @property
    def file_month(self):
        return date.fromisoformat(f"{self.file or self.pickup[:7]}-01"[:10])

    def as_raw(self):
        return {
            "file_month": self.file_month,
            "revision": self.revision,
            "hvfhs_license_num": self.licence,
            "tpep_pickup_datetime": self.pickup_time,
            "pickup_datetime": self.pickup_time,
            "tpep_dropoff_datetime": self.dropoff_time,
            "dropoff_datetime": self.dropoff_time,
            "passenger_count": self.passengers,
            "pulocationid": self.origin,
            "dolocationid": self.destination,
            "payment_type": self.payment,
            "trip_distance": self.miles,
            "trip_miles": self.miles,
            "fare_amount": self.fare,
            "base_passenger_fare": self.fare,
            "total_amount": self.fare,
            "tip_amount": self.tip,
            "tips": self.tip,
            "request_datetime": self.request_time,
            "driver_pay": self.pay,
            "shared_request_flag": self.shared,
            "dispatching_base_num": self.base,
            "vendorid": self.vendor,
            "store_and_fwd_flag": self.sent_late,
            "tolls_amount": self.tolls,
            "tolls": self.tolls,
            "congestion_surcharge": self.surcharge,
        }


def write_trips(path, schema_name, trips, without=()):
    """Write trips to a single Parquet file using the named raw schema."""
    schema = pa.schema(
        {
            name: data_type
            for name, data_type in SCHEMAS[schema_name].items()
            if name not in without
        }
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([trip.as_raw() for trip in trips], schema), path
    )
    return str(path)


def yellow_layout(file_month):
    return "yellow_newer" if file_month.year >= 2025 else "yellow_older"


def write_snapshot(output_dir, yellow=(), rideshare=(), reissued=(), zones=ZONES):
    tables = {"rideshare_trips": rideshare, "rideshare_reissued": reissued}
    for schema_name in ("yellow_older", "yellow_newer"):
        tables[schema_name] = [
            trip for trip in yellow if yellow_layout(trip.file_month) == schema_name
        ]
    for schema_name, trips in tables.items():
        write_trips(Path(output_dir, f"{schema_name}.parquet"), schema_name, trips)
    schema = pa.schema(
        {"locationid": INT, "borough": TEXT, "zone_name": TEXT, "service_zone": TEXT}
    )
    zone_rows = [dict(zip(schema.names, zone, strict=True)) for zone in zones]
    pq.write_table(
        pa.Table.from_pylist(zone_rows, schema), Path(output_dir, "taxi_zones.parquet")
    )
    return str(output_dir)


def write_monthly_files(raw_dir, yellow=(), rideshare=()):
    """Write monthly files in the published format (no ``file_month`` column) and the zone lookup to ``raw_dir``."""
    for service, trips in {"yellow": yellow, "fhvhv": rideshare}.items():
        for month in {trip.file_month for trip in trips}:
            schema_name = (
                yellow_layout(month) if service == "yellow" else "rideshare_trips"
            )
            path = Path(raw_dir, f"{service}_tripdata_{month:%Y-%m}.parquet")
            write_trips(
                path,
                schema_name,
                [trip for trip in trips if trip.file_month == month],
                without=["file_month"],
            )
    lookup_path = Path(raw_dir, "taxi_zone_lookup.csv")
    if not lookup_path.exists():
        lookup_path.parent.mkdir(parents=True, exist_ok=True)
        lookup_path.write_text(
            "LocationID,Borough,Zone\n1,Harbour,Quay\n2,Uplands,Mill\n3,Uplands,Moor\n4,N/A,\n5,,\n"
        )
    return str(raw_dir)


def generate_dirty_trips(count, seed):
    """Generate random trips skewed to a few zones, timestamps and amounts, including invalid and boundary values."""
    rng = random.Random(seed)
    days = [
        "2019-01-31",
        "2019-02-01",
        "2019-02-02",
        "2019-03-10",
        "2019-12-31",
        "2020-01-01",
        "2020-04-15",
    ]
    days += [
        "2020-06-30",
        "2020-07-01",
        "2020-12-31",
        "2025-01-01",
        "2025-11-20",
        "2025-12-24",
        "2025-12-31",
    ]
    edge_pickups = [
        None,
        "1500-01-01",
        "2001-01-01",
        "2021-01-01",
        "2024-12-31 23:59:59.999999",
        "2084-01-01",
    ]
    edge_pickups += ["2019-03-10 02:30:00", "2020-12-31 23:59:59.999999"]
    edge_amounts = [
        None,
        0.0,
        -0.0,
        -3.0,
        math.nan,
        math.inf,
        -math.inf,
        1e-9,
        100.0,
        500.0,
        1e9,
    ]
    edge_zones = [None, 0, -1, 999, 2**31 - 1, 2**40]

    def maybe_replace(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.1 else value

    def generate_trip():
        day = rng.choice(days)
        time_of_day = timedelta(
            minutes=maybe_replace(30 * rng.randrange(48), [rng.uniform(0, 1439)])
        )
        file_month = maybe_replace(
            day[:7], ["2018-12", "2019-03", "2020-07", "2020-07-15", "2025-02"]
        )
        return Trip(
            pickup=maybe_replace(
                str(datetime.fromisoformat(day) + time_of_day), edge_pickups
            ),
            origin=maybe_replace(rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7]), edge_zones),
            destination=maybe_replace(
                rng.choice([1, 2, 2, 2, 3, 4, 5, 6, 7]), edge_zones
            ),
            minutes=maybe_replace(
                rng.choice([5, 30, 60, rng.uniform(1, 50)]),
                [None, -5, 0, 1, 180, 1440, 1441, 9e4],
            ),
            miles=maybe_replace(
                rng.choice([1.0, 2.0, 5.0, 10.0, rng.uniform(0.1, 20)]), edge_amounts
            ),
            fare=maybe_replace(
                rng.choice([8.0, 10.0, 40.0, rng.randrange(300, 2000) / 100]),
                edge_amounts,
            ),
            tip=maybe_replace(rng.choice([0.0, 2.0]), edge_amounts),
            file=file_month,
            revision=rng.choice([1, 2, 3]),
            passengers=maybe_replace(
                rng.choice([1, 2]),
                [None, 0] if file_month >= "2025" else [None, -0.0, 1.5, math.nan],
            ),
            payment=maybe_replace(rng.choice([1, 2]), [None, 0, 2**35]),
            licence=maybe_replace(
                rng.choice(["RS1", "RS2"]), [None, "", "  ", " rs1 ", "\tRS1", "straße"]
            ),
            wait=maybe_replace(rng.uniform(1, 15), [None, -20, 0, 180, 181]),
            pay=maybe_replace(rng.uniform(4, 30), edge_amounts),
            shared=maybe_replace(rng.choice("YNN"), [None, "", "y"]),
        )

    def add_billing_fields(trip):
        return replace(
            trip,
            base=maybe_replace(
                f"B{int(rng.expovariate(0.2))}", [None, "", " b1", "free, text " * 50]
            ),
            vendor=maybe_replace(rng.choice([1, 2]), [None, 2**35]),
            sent_late=maybe_replace(rng.choice("YNN"), [None, "", "y"]),
            tolls=maybe_replace(rng.choice([0.0, 0.0, 6.5]), edge_amounts),
            surcharge=maybe_replace(rng.choice([0.0, 2.5]), edge_amounts),
        )

    base_trips = [generate_trip() for _ in range(count)]
    trips = [add_billing_fields(base_trip) for base_trip in base_trips]
    resent_trips = [replace(trip, file="2020-08") for trip in trips[: count // 20]]
    reversed_fares = [
        replace(trip, fare=-trip.fare)
        for trip in trips[: count // 10]
        if trip.fare is not None
    ]
    return (
        trips
        + resent_trips
        + reversed_fares
        + reversed_fares[:10] * 3
        + trips[-1:] * 40
    )


def write_dirty_snapshot(output_dir, seed=0):
    rideshare = generate_dirty_trips(2500, seed + 1)
    reissued = [
        trip
        for trip in generate_dirty_trips(600, seed + 2)
        if trip.file in ("2019-02", "2020-04")
    ]
    reissued += [
        Trip("2001-01-01", file="2025-11"),
        Trip("2025-07-04"),
        Trip("2019-12-31", revision=1),
    ]
    april_trips = [
        replace(trip, revision=2) for trip in rideshare if trip.file == "2020-04"
    ]
    reissued += april_trips[20:] + [
        replace(trip, fare=12.34) for trip in april_trips[10:30]
    ]
    misfiled_trips = [
        Trip("2020-04-15", file="0001-01"),
        Trip("2020-04-15", file="9999-12"),
    ]
    return write_snapshot(
        output_dir,
        generate_dirty_trips(1500, seed),
        rideshare + misfiled_trips,
        reissued,
    )
