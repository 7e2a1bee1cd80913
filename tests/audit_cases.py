"""Small hand-built feeds and contract for worked audit cases.

All rows are made up for the tests. Each case is one package with its own
tracking id; the expected outcome of each is worked out by hand from the audit
rules (contract rate, fuel rate, tolerances, grace, fee rules).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal as D

from pyspark.sql import SparkSession

from parcel_audit import schemas
from parcel_audit.sources.tables import Contract, Sources

SCAN = datetime(2026, 3, 2, 8, 0, 0)
DOCK = datetime(2026, 3, 2, 12, 0, 0)
INVOICE_DATE = date(2026, 3, 9)
REBILL_DATE = date(2026, 3, 30)
GROUND_ON_TIME = DOCK + timedelta(hours=100)
AIR_DUE = DOCK + timedelta(hours=24)


def contract(spark: SparkSession) -> Contract:
    y0, y1 = date(2026, 1, 1), date(2026, 12, 31)
    rates = []
    for lo, hi, amount in [(1, 5, "13.00"), (6, 8, "15.04"), (9, 10, "16.40"), (11, 150, "30.00")]:
        rates.append(("KWK", "GROUND", 4, lo, hi, D(amount), y0, y1))
    for lo, hi, amount in [(1, 5, "38.35"), (6, 150, "50.00")]:
        rates.append(("KWK", "NEXT_DAY_AIR", 4, lo, hi, D(amount), y0, y1))
    fuel = [
        ("KWK", date(2026, 2, 23), date(2026, 3, 1), D("0.16000")),
        ("KWK", date(2026, 3, 2), date(2026, 3, 8), D("0.16750")),
        ("KWK", date(2026, 3, 9), date(2026, 3, 15), D("0.17000")),
    ]
    return Contract(
        contract_terms=spark.createDataFrame(
            [("KWK", "C-2026", 166, y0, y1, "USD")], schemas.CONTRACT_TERMS
        ),
        service_levels=spark.createDataFrame(
            [
                ("KWK", "GROUND", 120, False, "ground"),
                ("KWK", "SECOND_DAY_AIR", 48, True, "second day"),
                ("KWK", "NEXT_DAY_AIR", 24, True, "next day"),
            ],
            schemas.SERVICE_LEVELS,
        ),
        zone_matrix=spark.createDataFrame([("KWK", "750", "606", 4)], schemas.ZONE_MATRIX),
        rate_card=spark.createDataFrame(rates, schemas.RATE_CARD),
        fuel_index=spark.createDataFrame(fuel, schemas.FUEL_INDEX),
        accessorial_tariff=spark.createDataFrame(
            [
                ("KWK", "RESIDENTIAL", D("6.00"), "DEST_ADDRESS_TYPE_RESIDENTIAL", True),
                ("KWK", "ADDRESS_CORRECTION", D("18.00"), "DEST_ADDRESS_NOT_CASS_VALIDATED", False),
                ("KWK", "DELIVERY_AREA_SURCHARGE", D("4.00"), "ALWAYS", True),
            ],
            schemas.ACCESSORIAL_TARIFF,
        ),
    )


class Feeds:
    def __init__(self):
        self.scans, self.edi, self.portal, self.fees = [], [], [], []
        self._n = 0

    def _id(self) -> int:
        self._n += 1
        return self._n

    def scan(self, tid, *, service="GROUND", weight="4.20", dims=("10", "8", "6"), address="COMMERCIAL",
             cass=True, scan=SCAN, dock=DOCK, carrier="KWK"):
        n = self._id()
        length, width, height = (None if x is None else D(x) for x in dims)
        self.scans.append((
            f"PK{n:013d}", tid, carrier, service, None if weight is None else D(weight), length, width, height,
            "WH-1", "75001", "60601", address, cass, scan, dock, D("0.00"),
        ))

    def edi_line(self, tid, *, weight="5.00", base="13.00", fuel="2.18", total=None, fees="0.00",
                 invoice="INV-0309", invoice_date=INVOICE_DATE, delivered=GROUND_ON_TIME, service="GROUND", zone=4,
                 record=None):
        n = self._id()
        total = D(total) if total is not None else D(base) + D(fuel) + D(fees)
        self.edi.append((
            record or f"EDI{n:013d}", tid, invoice, D(weight), D(base), D(fuel), total, service, zone, "60601",
            delivered, invoice_date,
        ))

    def portal_line(self, tid, *, weight="5.00", base="13.00", fuel="2.18", total=None, invoice="PINV-1",
                    invoice_date=REBILL_DATE, extracted=datetime(2026, 3, 30, 10, 0), delivered=GROUND_ON_TIME,
                    service="GROUND", zone=4, carrier="kwk"):
        n = self._id()
        total = D(total) if total is not None else D(base) + D(fuel)
        self.portal.append((
            n, tid, invoice, carrier, D(weight), D(base), D(fuel), total, extracted, "portal document",
            invoice_date, service, zone, delivered, "60601",
        ))

    def fee(self, tid, code, amount, *, invoice="INV-0309"):
        n = self._id()
        self.fees.append((f"ACC-{n}", tid, invoice, "edi", 1, code, D(amount), INVOICE_DATE))

    def sources(self, spark: SparkSession) -> Sources:
        return Sources(
            wms_package_scans=spark.createDataFrame(self.scans, schemas.WMS_PACKAGE_SCANS),
            edi_invoices=spark.createDataFrame(self.edi, schemas.EDI_INVOICES),
            portal_invoices=spark.createDataFrame(self.portal, schemas.PORTAL_INVOICES),
            accessorial_charges=spark.createDataFrame(self.fees, schemas.ACCESSORIAL_CHARGES),
        )


AIR = dict(service="NEXT_DAY_AIR")
AIR_LINE = dict(base="38.35", fuel="6.42", service="NEXT_DAY_AIR", delivered=AIR_DUE - timedelta(hours=2))

# case -> (status, anomaly codes, total recoverable, priority)
EXPECTED = {
    "C01": ("CLEAN", "", "0.00", "NONE"),
    "C02": ("CLEAN", "", "0.00", "NONE"),
    "C03": ("AWAITING_INVOICE", "", "0.00", "REVIEW"),
    "C04": ("CLEAN", "", "0.00", "NONE"),
    "C05": ("ANOMALY_DETECTED", "WEIGHT_INFLATION", "0.00", "P4_NO_COST_VARIANCE"),
    "C06": ("ANOMALY_DETECTED", "WEIGHT_INFLATION | BASE_RATE_OVERCHARGE", "2.38", "P3_AGGREGATE_FOR_QBR"),
    "C07": ("ANOMALY_DETECTED", "WEIGHT_INFLATION | BASE_RATE_OVERCHARGE", "1.59", "P3_AGGREGATE_FOR_QBR"),
    "C08": ("CLEAN", "", "0.00", "NONE"),
    "C09": ("CLEAN", "", "0.05", "NONE"),
    "C10": ("ANOMALY_DETECTED", "BASE_RATE_OVERCHARGE", "0.06", "P3_AGGREGATE_FOR_QBR"),
    "C11": ("CLEAN", "", "0.00", "NONE"),
    "C12": ("CLEAN", "", "0.50", "NONE"),
    "C13": ("ANOMALY_DETECTED", "UNAUTHORIZED_RESIDENTIAL_FEE", "5.20", "P3_AGGREGATE_FOR_QBR"),
    "C14": ("CLEAN", "", "0.00", "NONE"),
    "C15": ("ANOMALY_DETECTED", "UNAUTHORIZED_ADDRESS_CORRECTION_FEE", "10.00", "P2_FILE_WEEKLY_BATCH"),
    "C16": ("CLEAN", "", "0.00", "NONE"),
    "C17": ("ANOMALY_DETECTED", "UNAUTHORIZED_ACCESSORIAL_OTHER", "25.00", "P1_FILE_IMMEDIATELY"),
    "C18": ("ANOMALY_DETECTED", "DUPLICATE_BILLING_COLLISION", "15.18", "P2_FILE_WEEKLY_BATCH"),
    "C19": ("CLEAN", "", "15.18", "NONE"),
    "C20": ("ANOMALY_DETECTED", "DUPLICATE_BILLING_COLLISION", "-5.00", "P4_NO_COST_VARIANCE"),
    "C21": ("CLEAN", "", "0.00", "NONE"),
    "C22": ("ANOMALY_DETECTED", "SLA_DELIVERY_FAILURE_REFUND", "44.77", "P1_FILE_IMMEDIATELY"),
    "C23": ("ANOMALY_DETECTED", "BASE_RATE_OVERCHARGE | SLA_DELIVERY_FAILURE_REFUND", "46.70", "P1_FILE_IMMEDIATELY"),
    "C24": ("ANOMALY_DETECTED", "DUPLICATE_BILLING_COLLISION | SLA_DELIVERY_FAILURE_REFUND", "89.54", "P1_FILE_IMMEDIATELY"),
    "C25": ("CLEAN", "", "0.00", "NONE"),
    "C26": ("UNRATEABLE_NO_TARIFF_MATCH", "", "0.00", "REVIEW"),
    "C27": ("CLEAN", "", "0.00", "NONE"),
    "C28": ("CLEAN", "", "0.00", "NONE"),
}


def build(spark: SparkSession) -> tuple[Sources, Contract]:
    f = Feeds()
    f.scan("C01"); f.edi_line("C01")
    # dirty key spellings of one tracking number join to each other
    f.scan(" c 02 "); f.edi_line("C02")
    f.scan("C03")
    f.scan("C04"); f.edi_line("C04", weight="5.20")
    f.scan("C05"); f.edi_line("C05", weight="5.21")
    f.scan("C06"); f.edi_line("C06", weight="8.00", base="15.04", fuel="2.52")
    f.scan("C07", dims=("12", "12", "9")); f.edi_line("C07", weight="10.00", base="16.40", fuel="2.75")
    f.scan("C08", dims=("5", "10", "16.61")); f.edi_line("C08")
    f.scan("C09"); f.edi_line("C09", base="13.05")
    f.scan("C10"); f.edi_line("C10", base="13.06")
    f.scan("C11"); f.edi_line("C11", base="12.00")
    f.scan("C12"); f.edi_line("C12", fuel="2.68")
    f.scan("C13"); f.edi_line("C13", fees="5.20"); f.fee("C13", "residential ", "5.20")
    f.scan("C14", address="RESIDENTIAL"); f.edi_line("C14", fees="50.00"); f.fee("C14", "RESIDENTIAL", "50.00")
    f.scan("C15"); f.edi_line("C15", fees="10.00"); f.fee("C15", "ADDRESS_CORRECTION", "10.00")
    f.scan("C16", cass=None); f.edi_line("C16", fees="19.00"); f.fee("C16", "ADDRESS_CORRECTION", "19.00")
    f.scan("C17"); f.edi_line("C17", fees="25.00"); f.fee("C17", "MYSTERY_FEE", "25.00")
    f.scan("C18"); f.edi_line("C18"); f.portal_line("C18", invoice="PINV-18")
    f.scan("C19"); f.edi_line("C19"); f.edi_line("C19")
    f.scan("C20"); f.edi_line("C20"); f.portal_line("C20", base="-5.00", fuel="0.00", invoice="PINV-20")
    f.scan("C21", **AIR); f.edi_line("C21", **{**AIR_LINE, "delivered": AIR_DUE + timedelta(minutes=15)})
    f.scan("C22", **AIR); f.edi_line("C22", **{**AIR_LINE, "delivered": AIR_DUE + timedelta(minutes=16)})
    f.scan("C23", **AIR)
    f.edi_line("C23", **{**AIR_LINE, "base": "40.00", "fuel": "6.70", "delivered": AIR_DUE + timedelta(hours=3)})
    f.scan("C24", **AIR)
    f.edi_line("C24", **{**AIR_LINE, "delivered": AIR_DUE + timedelta(hours=3)})
    f.portal_line("C24", base="38.35", fuel="6.42", service="NEXT_DAY_AIR", invoice="PINV-24",
                  delivered=AIR_DUE - timedelta(hours=1))
    f.scan("C25"); f.edi_line("C25", delivered=DOCK + timedelta(hours=120 + 48))
    f.scan("C26", weight="151.00"); f.edi_line("C26", weight="151.00", base="99.00", fuel="16.58")
    f.scan("C27", scan=datetime(2026, 6, 1, 8, 0), dock=datetime(2026, 6, 1, 12, 0))
    f.edi_line("C27", invoice_date=date(2026, 6, 8), delivered=datetime(2026, 6, 3, 12, 0))
    f.scan("C28"); f.edi_line("C28", total="15.68")
    # an invoice for a package never scanned, and rows with no tracking id at all
    f.edi_line("C29")
    f.scan(None)
    f.edi_line(None)
    return f.sources(spark), contract(spark)
