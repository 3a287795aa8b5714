"""Small survey archives built in memory for tests. All values are made up."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from landfall.survey import RESPONSE_HEADER

LANDING = "/landing"


def response_csv(rows: list[list[str]], header: list[str] = RESPONSE_HEADER, newline: str = "\n", bom: bool = False) -> bytes:
    def field(v: str) -> str:
        if any(ch in v for ch in ',"\r\n'):
            return '"' + v.replace('"', '""') + '"'
        return v

    lines = [",".join(field(v) for v in header)] + [",".join(field(v) for v in r) for r in rows]
    text = newline.join(lines) + newline
    return (b"\xef\xbb\xbf" if bom else b"") + text.encode("utf-8")


def question_csv(rows: list[tuple[str, str, str]]) -> bytes:
    lines = ["qid,qname,question,force_resp,type,selector"]
    for qid, qname, question in rows:
        q = '"' + question.replace('"', '""') + '"'
        lines.append(f"{qid},{qname},{q},FALSE,MC,SAVR")
    return ("\n".join(lines) + "\n").encode("utf-8")


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def answer_row(rid: int, **answers: str) -> list[str]:
    base = {c: "" for c in RESPONSE_HEADER}
    base.update({
        "ResponseId": str(rid), "MainBranch": "I am a developer by profession", "Gender": "Man",
        "Country": "Atlantis", "Age": "25-34 years old", "WorkExp": "007", "RemoteWork": "Remote",
        "ConvertedCompYearly": "NA",
    })
    base.update(answers)
    return [base[c] for c in RESPONSE_HEADER]


def corrupt_crc(data: bytes) -> bytes:
    """Flip one byte of the first member's compressed data, keeping the ZIP structure."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        info = zf.infolist()[0]
    start = info.header_offset + 30 + len(info.filename.encode()) + len(info.extra)
    raw = bytearray(data)
    raw[start + 2] ^= 0xFF
    return bytes(raw)


def landing_rows(archives: dict[str, tuple[bytes, dt.datetime]]) -> list[tuple]:
    return [(f"{LANDING}/{name}", when, len(data), data) for name, (data, when) in archives.items()]


LANDING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
