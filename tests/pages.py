"""Build landed-page DataFrames from hand-written XML bodies."""

from datetime import datetime, timedelta

from scriptorium import schemas

LIST = "https://oai.example/oai2?verb=ListRecords&metadataPrefix=marcxml&from=2017-01-01"
TOKEN = "https://oai.example/oai2?verb=ListRecords&resumptionToken=t"
GET = "https://oai.example/oai2?verb=GetRecord&metadataPrefix=marcxml&identifier=oai:example:13"


def pages_df(spark, bodies, chain="c1", url=LIST, status=200):
    """One landed row per body, fetched one minute apart, in order."""
    t0 = datetime(2025, 1, 1)
    rows = []
    for i, b in enumerate(bodies):
        if isinstance(b, tuple):
            rows.append(b)
        else:
            rows.append((chain, i, t0 + timedelta(minutes=i), url, status, None, b))
    return spark.createDataFrame(rows, schemas.LANDED_PAGES)


def inspire_page(*records, token=None):
    tok = "" if token is None else f'<resumptionToken cursor="0">{token}</resumptionToken>'
    return (
        '<OAI-PMH xmlns="http://www.openarchives.org/OAI/2.0/"><ListRecords>'
        + "".join(records)
        + tok
        + "</ListRecords></OAI-PMH>"
    )


def marc_record(rid, fields, datestamp="2017-01-01T08:30:00Z", control=True):
    cf = f'<controlfield tag="001">{rid}</controlfield>' if control else ""
    body = "".join(
        f'<datafield tag="{tag}">'
        + "".join(f'<subfield code="{c}">{v}</subfield>' if v is not None else f'<subfield code="{c}"/>' for c, v in subs)
        + "</datafield>"
        for tag, subs in fields
    )
    return (
        f"<record><header><identifier>oai:example:{rid}</identifier><datestamp>{datestamp}</datestamp></header>"
        f'<metadata><record xmlns="http://www.loc.gov/MARC21/slim">{cf}{body}</record></metadata></record>'
    )


THEORY = ("650", [("2", "INSPIRE"), ("a", "Theory-HEP")])
AUTHOR = ("100", [("a", "Lind, Sam")])
