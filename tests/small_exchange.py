"""Five synthetic users and their activity, small enough to compute expected results by hand."""

from datetime import date
from decimal import Decimal

from spreadhouse.schemas import ENTITY_COLUMNS, source_schema
from spreadhouse.sources.raw_exports import EXPORT_NAMES
from tests.support import at, create_df

DAY = date(2022, 5, 23)

RECORDS = {
    "users": ["u1", "u2", "u3", "u4", "u5"],
    "deposits": [
        "1,2022-05-19 10:00:00+00:00,u1,10,mxn,complete",
        "2,2022-05-20 10:00:00+00:00,u1,10,mxn,complete",
        "3,2022-05-21 10:00:00+00:00,u1,10,mxn,complete",
        "4,2022-05-22 19:30:00-06:00,u1,0.00000001,btc,complete",
        "5,2022-05-23 23:59:59.999999+00:00,u1,100.5,mxn,complete",
        "6,2022-05-24 00:00:00+00:00,u1,7,mxn,complete",
        "7,2022-05-23 08:00:00+00:00,u2,20,mxn,complete",
        "8,2022-05-23 09:00:00+00:00,u2,,usd,complete",
        "9,2022-05-23 09:30:00+00:00,u2,-5,mxn,complete",
        "10,2022-05-23 10:00:00+00:00,u3,50,eth,failed",
    ],
    "withdrawals": [
        "1,2022-05-23 12:00:00+00:00,u1,5,app,mxn,complete",
        "2,2022-05-01 12:00:00+00:00,u1,5,web,btc,complete",
        "3,2022-05-23 13:00:00+00:00,u4,1,app,xrp,complete",
        "4,2022-05-23 14:00:00+00:00,u2,1,web,usd,failed",
    ],
    "events": [
        "1,2022-04-22 23:59:59+00:00,u1,login",
        "2,2022-04-23 00:00:00+00:00,u1,login",
        "3,2022-05-23 23:00:00+00:00,u1,login_api",
        "4,2022-05-25 00:00:00+00:00,u1,logout",
        "5,2022-05-23 10:00:00+00:00,u2,logout",
    ],
}

_PARSERS = {"id": int, "event_timestamp": at, "amount": Decimal}


def create_source_dfs(spark, records=RECORDS):
    """Parse CSV records into a typed source DataFrame for each entity."""

    def parse_record(entity, record):
        fields = zip(ENTITY_COLUMNS[entity], record.split(","))
        return (
            *(_PARSERS.get(name, str)(text) if text else None for name, text in fields),
            DAY,
        )

    return {
        entity: create_df(
            spark,
            [parse_record(entity, record) for record in lines],
            source_schema(entity),
        ).coalesce(1)
        for entity, lines in records.items()
    }


def write_exports(output_dir, records=RECORDS):
    """Write one CSV file per entity in the source system's export format."""
    output_dir.mkdir(parents=True)
    for entity, lines in records.items():
        header = ",".join(ENTITY_COLUMNS[entity])
        (output_dir / EXPORT_NAMES[entity]).write_text("\n".join([header, *lines]))
    return str(output_dir)
