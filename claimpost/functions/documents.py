"""Render letters as Word documents (Office Open XML, ECMA-376).

The format supports any script without embedded fonts, and adjusters can still sign and edit it.
Spark expressions build the XML; Python only zips it.
"""

import io
import zipfile

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimpost.functions.templates import fill_template

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_MAIN_PART = "word/document.xml"
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'{_PROLOG}<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        '<Default Extension="rels"'
        ' ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/{_MAIN_PART}" ContentType='
        '"application/vnd.openxmlformats-officedocument.wordprocessingml.document.main+xml"/>'
        "</Types>"
    ),
    "_rels/.rels": (
        f'{_PROLOG}<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
        f'<Relationship Id="rId1" Target="{_MAIN_PART}"'
        f' Type="{_SCHEMA_BASE_URL}/officeDocument/2006/relationships/officeDocument"/>'
        "</Relationships>"
    ),
}

# A bold 14-point heading over 11-point text, on US Letter paper with one-inch margins.
_FONT = '<w:rFonts w:ascii="Arial" w:hAnsi="Arial" w:cs="Arial"/>'
_TEXT = '<w:t xml:space="preserve">'
_SPACED_PARAGRAPH_START = '<w:p><w:pPr><w:spacing w:after="240"/></w:pPr>'
_HEADING_START = f'{_SPACED_PARAGRAPH_START}<w:r><w:rPr>{_FONT}<w:b/><w:sz w:val="28"/></w:rPr>{_TEXT}'
_PARAGRAPH_START = (
    f'{_SPACED_PARAGRAPH_START}<w:r><w:rPr>{_FONT}<w:sz w:val="22"/></w:rPr>{_TEXT}'
)
_PARAGRAPH_END = "</w:t></w:r></w:p>"
_PAGE_SETUP = (
    '<w:sectPr><w:pgSz w:w="12240" w:h="15840"/><w:pgMar w:top="1440" w:right="1440"'
    ' w:bottom="1440" w:left="1440" w:header="720" w:footer="720" w:gutter="0"/></w:sectPr>'
)
_DOCUMENT_TEMPLATE = (
    f'{_PROLOG}<w:document xmlns:w="{_SCHEMA_BASE_URL}/wordprocessingml/2006/main"><w:body>'
    f"{_HEADING_START}{{heading}}{_PARAGRAPH_END}{_PARAGRAPH_START}{{text}}{_PARAGRAPH_END}{_PAGE_SETUP}</w:body></w:document>"
)

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F￾￿]"


def build_document_xml(heading: Column, text: Column) -> Column:
    """Build the XML of the main document part. An empty line in the text starts a new paragraph."""
    paragraphs = F.replace(
        _escape_xml(text), F.lit("\n\n"), F.lit(_PARAGRAPH_END + _PARAGRAPH_START)
    )
    values = {
        "heading": _convert_breaks(_escape_xml(heading)),
        "text": _convert_breaks(paragraphs),
    }
    return fill_template(_DOCUMENT_TEMPLATE, values, values.get)


def pack_document(xml: str) -> bytes:
    """Package the XML as .docx bytes. No write time is stored, so the output is deterministic."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in _FIXED_PARTS.items():
            archive.writestr(zipfile.ZipInfo(name), content)
        archive.writestr(zipfile.ZipInfo(_MAIN_PART), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _escape_xml(text: Column) -> Column:
    for character, entity in _ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    text = F.regexp_replace(text, _INVALID_XML_CHARS, "\N{REPLACEMENT CHARACTER}")
    return F.regexp_replace(text, r"\r\n?", "\n")


def _convert_breaks(text: Column) -> Column:
    for character, element in (("\n", "<w:br/>"), ("\t", "<w:tab/>")):
        text = F.replace(text, F.lit(character), F.lit(f"</w:t>{element}{_TEXT}"))
    return text
