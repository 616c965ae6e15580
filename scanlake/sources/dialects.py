"""Column layouts of the two scanner export dialects."""

from __future__ import annotations

from dataclasses import dataclass

# The 31 columns of a QID-dialect export, in export order.
QID_COLUMNS = (
    "ip", "dns", "team", "netbios", "trackingmethod", "os", "ipstatus", "qid",
    "title", "vulnstatus", "type", "severity", "port", "protocol", "fqdn",
    "ssllayer", "firstdetected", "lastdetected", "timesdetected",
    "datelastfixed", "cveid", "vendorreference", "bugtraqid", "threat",
    "impact", "solution", "exploitability", "associatedmalware", "results",
    "pcivuln", "category",
)

# The ten documented columns of an R7-dialect export plus the site column.
R7_COLUMNS = (
    "assetipaddress", "assetname", "assetosname", "rapidid",
    "vulnerabilitytitle", "vulnerabilityseveritylevel", "vulnerabilityreference",
    "vulnerabilitysolution", "vulnerabilitytestdate", "vulnerablesince",
    "sitename",
)

QID_DATE_COLUMNS = ("firstdetected", "lastdetected", "datelastfixed")
R7_DATE_COLUMNS = ("vulnerabilitytestdate", "vulnerablesince")


@dataclass(frozen=True)
class Dialect:
    """What differs between export dialects: names, keys and master columns."""

    name: str
    findings_table: str
    columns: tuple
    host_column: str
    host_attributes: tuple
    vuln_key: str
    vuln_attributes: tuple
    vuln_key_is_number: bool
    severity_column: str


QID = Dialect(
    name="qid",
    findings_table="qid_findings",
    columns=QID_COLUMNS,
    host_column="ip",
    host_attributes=("dns", "os", "trackingmethod"),
    vuln_key="qid",
    vuln_attributes=("title", "vulnstatus", "type", "severity", "cveid",
                     "vendorreference", "pcivuln", "category", "threat",
                     "impact", "solution"),
    vuln_key_is_number=True,
    severity_column="severity",
)

R7 = Dialect(
    name="r7",
    findings_table="r7_findings",
    columns=R7_COLUMNS,
    host_column="assetipaddress",
    host_attributes=("assetname", "assetosname"),
    vuln_key="rapidid",
    vuln_attributes=("vulnerabilitytitle", "vulnerabilityseveritylevel",
                     "vulnerabilityreference", "vulnerabilitysolution"),
    vuln_key_is_number=False,
    severity_column="vulnerabilityseveritylevel",
)

DIALECTS = {"qid": QID, "r7": R7}


def canonical_header(name: str) -> str:
    """Header text with spaces removed and lower-cased."""
    return name.replace(" ", "").lower()
