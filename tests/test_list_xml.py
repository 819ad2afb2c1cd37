"""Published list files and European documents to canonical rows, with broken documents among them. All subjects are made up."""

from __future__ import annotations

import json
import os

import pytest

from listwarden.plans import ingestion_jobs

US = """<?xml version="1.0"?><s:data xmlns:s="urn:x">
  <s:referenceValue refId="1"><s:value>SDN List</s:value></s:referenceValue><s:referenceValue refId="2"><s:value> </s:value></s:referenceValue>
  <s:entity><s:note>ignored</s:note><s:generalInfo><s:identityId>007</s:identityId><s:entityType>Individual</s:entityType></s:generalInfo>
    <s:names><s:name><s:isPrimary>false</s:isPrimary><s:translations><s:translation><s:formattedFullName>El Zorro</s:formattedFullName></s:translation></s:translations></s:name>
      <s:name><s:isPrimary>true</s:isPrimary><s:translations><s:translation><s:formattedFullName>P&#233;rez, Ana &amp; Co</s:formattedFullName>
        <s:formattedLastName>P&#233;rez</s:formattedLastName></s:translation></s:translations></s:name></s:names>
    <s:sanctionsLists><s:sanctionsList refId="1" datePublished="2020-01-02">x</s:sanctionsList></s:sanctionsLists></s:entity></s:data>"""
UN = """<CONSOLIDATED_LIST><INDIVIDUALS><INDIVIDUAL><DATAID>11</DATAID><FIRST_NAME>Juan</FIRST_NAME><THIRD_NAME> Mar&#237;n </THIRD_NAME>
  <NATIONALITY><VALUE>Peru</VALUE></NATIONALITY><INDIVIDUAL_ALIAS><ALIAS_NAME>Jota</ALIAS_NAME></INDIVIDUAL_ALIAS><INDIVIDUAL_ALIAS/>
  <INDIVIDUAL_DATE_OF_BIRTH><YEAR>1970</YEAR></INDIVIDUAL_DATE_OF_BIRTH><INDIVIDUAL_DOCUMENT><NUMBER>A-1</NUMBER></INDIVIDUAL_DOCUMENT></INDIVIDUAL>
  </INDIVIDUALS><ENTITIES><ENTITY><DATAID>12</DATAID><FIRST_NAME>Acme</FIRST_NAME><LIST_TYPE><VALUE>UN List</VALUE></LIST_TYPE></ENTITY></ENTITIES></CONSOLIDATED_LIST>"""


def write(root, source, day, text):
    os.makedirs(f"{root}/{source}/{day}", exist_ok=True)
    with open(f"{root}/{source}/{day}/list.xml", "w", encoding="utf-8") as f:
        f.write(text)


def test_list_files_to_canonical_rows(spark, tmp_path):
    root = str(tmp_path / "raw")
    write(root, "OFAC", "20260101", US)
    write(root, "UN", "20260101", UN)
    write(root, "UN", "20260201", UN[:-40])  # cut off after both subjects
    write(root, "OFAC", "20260201", "<data/>")
    rows = {(r.fuente, r.snapshot_day, r.origen_id): r for r in ingestion_jobs.ingest_raw_lists(spark, root, report=str(tmp_path / "report")).collect()}
    assert rows.keys() == {("OFAC", "20260101", "007"), ("UN", "20260101", "11"), ("UN", "20260101", "12")}
    us, un = rows["OFAC", "20260101", "007"], rows["UN", "20260101", "11"]
    assert (us.nombres, us.apellidos, us.aliases, us.tipo_sujeto) == ("PEREZ, ANA & CO", "PEREZ", ["EL ZORRO"], "PERSONA_NATURAL")
    assert (us.tipo_sancion, us.fecha_sancion) == ("List=SDN LIST", "2020-01-02")
    assert (un.nombres, un.aliases, un.nacionalidad, un.fecha_nacimiento, un.numero_documento) == ("JUAN MARIN", ["JOTA"], ["PERU"], "1970-01-01", "A-1")
    report = {(r.source, r.snapshot_day): (r.subjects, r.error) for r in spark.read.parquet(str(tmp_path / "report")).collect()}
    assert report["OFAC", "20260101"] == (1, None) and report["UN", "20260101"] == (2, None)
    assert report["OFAC", "20260201"][1] == "no subjects" and "ExpatError" in report["UN", "20260201"][1]


def test_european_documents(spark, tmp_path):
    subjects = """<e:any logicalId=" 5 "><e:designation>9</e:designation><e:nameAlias wholeName=" "/><e:nameAlias wholeName="Ana &#38; Co & Sons"/>
        <e:nameAlias wholeName="AT&T"/><e:nameAlias wholeName="at&amp;t"/><e:person><e:birthdate year="1950"/><e:birthdate year="1951"/></e:person></e:any>
        <e:other><e:person/></e:other><plain logicalId="6"><nameAlias/><deep><nameAlias wholeName="x"/></deep></plain>"""
    docs = [("a", "20260101", f"<?xml version='1.0' encoding='UTF-16'?><!-- a & b --><e:export>{subjects}</e:export>"),
            ("b", "20260101", "<export><x><nameAlias wholeName='lost'/></x>"), ("c", "20260201", "<export/>")]
    spark.createDataFrame(docs, "path string, snapshot_day string, xml string").write.parquet(str(tmp_path / "xml_files.parquet"))
    rows = {r.origen_id: r for r in ingestion_jobs.ingest_eu_snapshot(spark, str(tmp_path), report=str(tmp_path / "report")).collect()}
    assert rows.keys() == {"5", "6"}
    assert (rows["5"].nombres, rows["5"].aliases, rows["5"].fecha_nacimiento) == ("ANA & CO & SONS", ["AT&T"], "1950-01-01")
    assert (rows["6"].nombres, rows["6"].aliases, rows["6"].tipo_sujeto) == (None, [], "PERSONA_JURIDICA")
    days = {r.snapshot_day: r.status for r in spark.read.parquet(str(tmp_path / "report/days")).collect()}
    assert days == {"20260101": "OK", "20260201": "FAILED"}
    failed = {r.path for r in spark.read.parquet(str(tmp_path / "report/documents")).where("error IS NOT NULL").collect()}
    assert failed == {"b", "c"}


def test_debarred_firms(spark, tmp_path):
    def row(*cells, tag="td"):
        return "<tr>" + "".join(f"<{tag}>{c}</{tag}>" for c in cells) + "</tr>"

    one = row("Acme  S.A.", "Peru", "06 May 2013", "12-DEC-2030", "Fraud")
    pages = [(1, 1, f"<table>{row('Firm', 'Country', 'From', 'To', 'Grounds', tag='th')}{one}{row('a', 'b')}</table>"),
             (1, 2, f"<table>{one.replace('Acme', 'ACME ')}{row(' ', 'Peru', '', '', '')}{row('Beta', '', 'x', 'Ongoing', '')}</table>"), (2, 1, "")]
    spark.createDataFrame(pages, "crawl_id long, page_no int, html string").write.parquet(str(tmp_path / "crawl_pages.parquet"))
    rows = {r.nombres: r for r in ingestion_jobs.ingest_debarred_firms(spark, str(tmp_path)).collect()}
    assert rows.keys() == {"ACME S.A.", "BETA"}
    acme, beta = rows["ACME S.A."], rows["BETA"]
    assert (acme.nacionalidad, acme.fecha_sancion, acme.fecha_vencimiento, acme.tipo_sancion) == (["PERU"], "2013-05-06", "2030-12-12", "FRAUD")
    assert (beta.nacionalidad, beta.fecha_sancion, beta.fecha_vencimiento, beta.tipo_sancion) == ([], None, None, None)
