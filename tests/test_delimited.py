"""Delimited-file readers: generated lines against a character-by-character reader."""

from __future__ import annotations

import pathlib
import random
import re

import pandas as pd
import pytest

from rankweave.functions.csv import csv_line


def ref_split(line: str, sep=",", quote='"', escape=None, strict=False):
    """Reference parser: returns the field list, or None when a quoted field is unclosed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == quote:
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                ch = line[i]
                if escape is not None and ch == escape and i + 1 < n:
                    buf.append(line[i + 1])
                    i += 2
                elif ch == quote:
                    if escape is None and i + 1 < n and line[i + 1] == quote:
                        buf.append(quote)
                        i += 2
                    else:
                        i += 1
                        break
                elif escape is not None and ch == escape:
                    return None
                else:
                    buf.append(ch)
                    i += 1
            tail = []
            while i < n and line[i] != sep:
                tail.append(line[i])
                i += 1
            fields.append("".join(buf) + ("" if strict else "".join(tail)))
        else:
            j = line.find(sep, i)
            j = n if j < 0 else j
            fields.append("" if strict else line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1


def test_csv_line_nulls_bare(spark):
    df = spark.createDataFrame([("Foo", None, "Bar", "b\"az", "")], "a string, b string, c string, d string, e string")
    line = df.select(csv_line(["a", "b", "c", "d", "e"]).alias("l")).first().l
    assert line == '"Foo",,"Bar","b""az",""'


def _files(tables, prefix):
    files = pd.read_parquet(f"{tables}/delimited_files.parquet")
    return files[files.path.str.startswith(prefix)].itertuples()


def _lines(content):
    body = content[:-1] if content.endswith("\n") else content
    for no, line in enumerate(body.split("\n"), start=1):
        yield no, line[:-1] if line.endswith("\r") else line


def _records(content, sep=",", quote='"'):
    """Reference record splitter: line ends outside quotes end a record."""
    body = content[:-2] if content.endswith("\r\n") else content[:-1] if content.endswith("\n") else content
    out, cur, inq, i = [], [], False, 0
    while i < len(body):
        ch = body[i]
        if ch == quote:
            inq = not inq
        if not inq and ch in "\r\n":
            if ch == "\r" and i + 1 < len(body) and body[i + 1] == "\n":
                i += 1
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    out.append("".join(cur))
    return out


def _int(text):
    t = text.strip(" \t\r\n\f\v")
    if not t or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


# Made-up files, one for each folder, with the lines and rejects they convert to.
CONVERSIONS = [
    ("funding", 'Ox,  "a ""b""",,""\r\n"open,1\nback\\slash, pad \n', ['"Ox","a \\"b\\"",,""', '"back\\\\slash"," pad "'], ['"open,1']),
    ("joblists", '"Ox","/p","/j"', ['"Ox","/p","/j"'], []),
    ("tabbed", 'made by\n\nOx\t"Rye"\t\t 7\n', ['"Ox","\\"Rye\\"",," 7"'], []),
    ("colon", "Ox:'10:30':4\n", ['"Ox","10:30","4"'], []),
    ("escaped", 'Ox,"6\\" \\\\",2\n"x\\"\n', ['"Ox","6\\" \\\\","2"'], ['"x\\"']),
    ("records", "Ox,1,2,3\n", ['"Ox","1","2","3"'], []),
    ("headed", " num ,name\n3,Ox\n", ['" num ","name"', '"3","Ox"'], []),
    ("renamed", "n,o\nOx,\n", ['"n","o"', '"Ox",'], []),
    ("addresses", 'name,address\r\nOx,"Mill Rd\r\nRye"\r\nElk,"open\n2,3\n', ['"name","address"', '"Ox","Mill Rd\r\nRye"'], ['Elk,"open\n2,3']),
]
