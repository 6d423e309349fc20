"""Licence places and labels against a search word by word."""

import re

from tabflow.llm.licenses import NOTICES, PHRASES, Notice, scan_licenses

TEXTS = [
    None, "", "nothing here", "Apache-License", "CC BY CC by cc by", "cc", "MIT licensee mit",
    "GNU General Public License, see the GNU  general\npublic license. MIT License",
    "Licensed under the Apache License, Version 2.0.", "Licensed under the new Apache License Version 2.0",
    "é cc by é", "word " * 50_000 + "apache license",
]


def expected(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_places_match_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, label string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in got.items()} == {
        i: expected(t) for i, t in enumerate(TEXTS)
    }
    assert got[8].labels == "apache,apache-2.0" and got[9].labels == "apache,apache-2.0"
    assert got[8].score == 1.0 and got[2].score == 0.0 and got[2].labels == ""
    assert scan_licenses(docs.limit(0)).count() == 0


def test_notices_of_other_licences_get_no_label(spark):
    mit = "Permission is hereby granted, free of charge, to any person "
    bsd = "Redistribution and use in source and binary forms, with or without modification, are "
    cc = "licensed under a Creative Commons Attribution"
    notices = {
        "Licensed under the GNU General Public License version 2": "gpl,gpl-2.0",
        "Licensed under the GNU General Public License, either version 3": "gpl,gpl-3.0",
        "Licensed under the GNU Lesser General Public License version 3": "",
        "Licensed under the GNU Library General Public License version 2": "",
        "Licensed under the Apache License, Version 2": "apache,apache-2.0",
        f"{cc} 4.0 International License": "cc-by-4.0",
        f"{cc} (BY) 4.0 International License": "cc-by-4.0",
        f"{cc}-NonCommercial 4.0 International License": "",
        f"{cc}-Non-Commercial 4.0 International License": "",
        f"{cc}-NonCommercial-ShareAlike 4.0 International License": "",
        f"{cc}-NoDerivatives 4.0 International License": "",
        f"{cc}-NonCommercial 4.0 International License. The text is {cc} 4.0 International License": "cc-by-4.0",
        "licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "licensed under CC BY-SA 4.0": "cc-by,cc-by-sa",
        "licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        "licensed under CC BY-NC 3.0": "cc-by,cc-by-nc",
        "Licensed under the Apache License, Version 2.1": "apache",
        "This file is not licensed under the Apache License, Version 2.0": "apache",
        "redistribute it under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License, or (at your option) any later version": "gpl,gpl-3.0",
        "redistribute it under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation, either version 3 of the License": "",
        mit + "obtaining a copy of this software": "mit-text",
        mit + "or organization obtaining a copy of the software": "",
        mit + "obtaining a copy of the Font Software": "",
        bsd + "permitted": "bsd-text",
        bsd + "not permitted": "",
        bsd + "prohibited": "",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in scan_licenses(docs).collect()}
    assert {text: got[i] for i, text in enumerate(notices)} == notices


def test_a_notice_can_be_added(spark):
    made_up = Notice("zebra-1.0", "you may use this file under the zebra terms version 1 0", "version 1 0")
    texts = ["You may use this file under the Zebra Terms, version 1.0!", "You may use this file under the Zebra Terms, version 1.2!",
             "You may use this whole file under the Zebra Terms, version 1.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in scan_licenses(docs, notices=[*NOTICES, made_up]).collect()}
    assert got == {0: "zebra-1.0", 1: "", 2: "zebra-1.0"}
