"""Fixed schemas, column orders, keys and length limits of every layer."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Source tables of the booking system, with only the columns the jobs read.
AIRPORTS = _struct(("airport_code", StringType()), ("airport_name", StringType()), ("city", StringType()))
AIRCRAFTS = _struct(("aircraft_code", StringType()), ("model", StringType()))
SEATS = _struct(("aircraft_code", StringType()), ("seat_no", StringType()), ("fare_conditions", StringType()))
FLIGHTS = _struct(
    ("flight_id", LongType()),
    ("flight_no", StringType()),
    ("scheduled_departure", TimestampType()),
    ("scheduled_arrival", TimestampType()),
    ("departure_airport", StringType()),
    ("arrival_airport", StringType()),
    ("status", StringType()),
    ("aircraft_code", StringType()),
    ("actual_departure", TimestampType()),
    ("actual_arrival", TimestampType()),
)
TICKETS = _struct(("ticket_no", StringType()), ("passenger_id", StringType()), ("passenger_name", StringType()))
TICKET_FLIGHTS = _struct(
    ("ticket_no", StringType()),
    ("flight_id", LongType()),
    ("fare_conditions", StringType()),
    ("amount", DecimalType(10, 2)),
)
DROP_RECORDS = _struct(
    ("record_id", LongType()),
    ("drop_name", StringType()),
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("uploaded_at", TimestampType()),
    ("record", StringType()),
)

SOURCE_SCHEMAS = {
    "airports": AIRPORTS,
    "aircrafts": AIRCRAFTS,
    "seats": SEATS,
    "flights": FLIGHTS,
    "tickets": TICKETS,
    "ticket_flights": TICKET_FLIGHTS,
    "drop_records": DROP_RECORDS,
}

# The 21 columns of the denormalised extract, in CSV field order.
EXTRACT = _struct(
    ("ticket_no", StringType()),
    ("passenger_id", StringType()),
    ("passenger_name", StringType()),
    ("flight_id", LongType()),
    ("fare_conditions", StringType()),
    ("amount", DecimalType(10, 2)),
    ("flight_no", StringType()),
    ("scheduled_departure", TimestampType()),
    ("actual_departure", TimestampType()),
    ("departure_airport", StringType()),
    ("airport_departure", StringType()),
    ("city_departure", StringType()),
    ("scheduled_arrival", TimestampType()),
    ("actual_arrival", TimestampType()),
    ("arrival_airport", StringType()),
    ("airport_arrival", StringType()),
    ("city_arrival", StringType()),
    ("status", StringType()),
    ("aircraft_code", StringType()),
    ("model", StringType()),
    ("seats_cnt", LongType()),
)
EXTRACT_COLUMNS = [f.name for f in EXTRACT.fields]

# The stage holds the same 21 fields, all as text.
STAGE_TEXT = StructType([StructField(name, StringType(), True) for name in EXTRACT_COLUMNS])

# Landing tables: the stage split into entities, still text, in landing column order.
LANDING_COLUMNS = {
    "flights": [
        "flight_id",
        "flight_no",
        "scheduled_departure",
        "actual_departure",
        "departure_airport",
        "scheduled_arrival",
        "actual_arrival",
        "arrival_airport",
        "status",
        "aircraft_code",
    ],
    "passengers": ["passenger_id", "passenger_name"],
    "aircraft": ["aircraft_code", "model", "seats_cnt"],
    "airports": ["airport_code", "airport_name", "city"],
    "ticket_flights": ["ticket_no", "flight_id", "passenger_id", "fare_conditions", "amount"],
}

# Key of each landing / normalised entity.
ENTITY_KEYS = {
    "passengers": ["passenger_id"],
    "airports": ["airport_code"],
    "aircraft": ["aircraft_code"],
    "flights": ["flight_id"],
    "ticket_flights": ["ticket_no", "flight_id"],
}

# Normalised layer.
NDA_PASSENGER = _struct(("passenger_id", StringType()), ("passenger_name", StringType()))
NDA_AIRPORT = _struct(("airport_code", StringType()), ("airport_name", StringType()), ("city", StringType()))
NDA_AIRCRAFT = _struct(("aircraft_code", StringType()), ("model", StringType()), ("seats_cnt", IntegerType()))
NDA_FLIGHTS = _struct(
    ("flight_id", LongType()),
    ("flight_no", StringType()),
    ("scheduled_departure", TimestampType()),
    ("actual_departure", TimestampType()),
    ("departure_airport", StringType()),
    ("scheduled_arrival", TimestampType()),
    ("actual_arrival", TimestampType()),
    ("arrival_airport", StringType()),
    ("status", StringType()),
    ("aircraft_code", StringType()),
)
NDA_TICKET_FLIGHT = _struct(
    ("ticket_no", StringType()),
    ("flight_id", LongType()),
    ("passenger_id", StringType()),
    ("fare_conditions", StringType()),
    ("amount", DecimalType(10, 2)),
)

# Length limits of the normalised columns (characters, trailing spaces excluded).
LIMITS = {
    "ticket_no": 20,
    "passenger_id": 20,
    "passenger_name": 25,
    "fare_conditions": 20,
    "departure_airport": 20,
    "arrival_airport": 20,
    "status": 20,
    "aircraft_code": 3,
    "model": 20,
    "airport_code": 3,
    "airport_name": 20,
    "city": 25,
    "flight_aircraft_code": 20,
}

# Star schema.
DIM_PASSENGERS = _struct(("id", LongType()), ("passenger_id", StringType()), ("passenger_name", StringType()))
DIM_AIRPORTS = _struct(
    ("airport_id", LongType()),
    ("airport_code", StringType()),
    ("airport_name", StringType()),
    ("city", StringType()),
)
DIM_AIRCRAFTS = _struct(
    ("aircraft_id", LongType()),
    ("aircraft_code", StringType()),
    ("model", StringType()),
    ("seats_cnt", IntegerType()),
)
DIM_TARIFF = _struct(("id", LongType()), ("fare_conditions", StringType()))
DIM_CALENDAR = _struct(("id", IntegerType()), ("date", DateType()))
FACT_FLIGHTS = _struct(
    ("flight_id", LongType()),
    ("flight_no", StringType()),
    ("pass_id", LongType()),
    ("date_departure_id", IntegerType()),
    ("date_arrival_id", IntegerType()),
    ("delay_departure", IntegerType()),
    ("delay_arrival", IntegerType()),
    ("departure_airport_id", LongType()),
    ("arrival_airport_id", LongType()),
    ("aircraft_id", LongType()),
    ("tariff", LongType()),
    ("price", DecimalType(10, 2)),
    ("ticket_no", StringType()),
)
FACT_COLUMNS = [f.name for f in FACT_FLIGHTS.fields]

# Warehouse tables, by the name they are written under.
WAREHOUSE_SCHEMAS = {
    "passenger": NDA_PASSENGER,
    "airport": NDA_AIRPORT,
    "aircraft": NDA_AIRCRAFT,
    "flights": NDA_FLIGHTS,
    "ticket_flight": NDA_TICKET_FLIGHT,
    "dim_passengers": DIM_PASSENGERS,
    "dim_airports": DIM_AIRPORTS,
    "dim_aircrafts": DIM_AIRCRAFTS,
    "dim_tariff": DIM_TARIFF,
    "dim_calendar": DIM_CALENDAR,
    "fact_flights": FACT_FLIGHTS,
}
WAREHOUSE_TABLES = list(WAREHOUSE_SCHEMAS)
