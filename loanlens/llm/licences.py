"""Notices by which texts put themselves under a public licence, and the passages of the licences' own texts."""

from __future__ import annotations

import re
from pathlib import Path

from .words import words_of

NOTICES = {
    "Apache-2.0": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["The MIT License (MIT)",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            """to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
            and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
            """The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability,
            fitness for a particular purpose and noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or other liability"""],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "LGPL": ["This work is licensed under the GNU Lesser General Public License, version 3",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "AGPL": ["This work is licensed under the GNU Affero General Public License, version 3",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
             """if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network
             an opportunity to receive the Corresponding Source of your version"""],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "ISC": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that
            the above copyright notice and this permission notice appear in all copies"""],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain",
                  """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
                  for any purpose, commercial or non-commercial, and by any means""",
                  """The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability,
                  fitness for a particular purpose and noninfringement. In no event shall the authors be liable for any claim, damages or other liability"""],
    "CC0-1.0": ["This work is licensed under a Creative Commons CC0 1.0 Universal License",
                "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
}
#: How short notices call each licence: "licensed under (the terms of) ...".
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License", "Apache 2.0"],
    "MIT": ["the MIT License", "MIT License"],
    "GPL": ["the GNU General Public License", "the GNU GPL", "the GPL"],
    "LGPL": ["the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"],
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL", "the AGPL"],
    "BSD": ["the BSD License", "BSD License"],
    "ISC": ["the ISC License", "ISC License"],
    "MPL-2.0": ["the Mozilla Public License", "the MPL"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "a Creative Commons CC0 License"],
}
#: How SPDX lines call each licence, up to its version.
SPDX = {"Apache-2.0": "Apache", "MPL-2.0": "MPL", "CC0-1.0": "CC0"}
for _short, _long in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                      "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    NOTICES[f"CC-{_short}"] = [f"This work is licensed under a Creative Commons {_long} 4.0 International License"]
    NAMES[f"CC-{_short}"] = [f"CC {_short} 4.0", f"CC {_short}", f"a Creative Commons {_long} License", f"the Creative Commons {_long} License"]

#: Words that notices use for one another, each with the one that stands for all.
SAME_WORDS = {"released": "licensed", "distributed": "licensed", "published": "licensed", "available": "licensed", "licenced": "licensed", "licence": "license"}

#: Files with whole licence texts, and the licence each belongs to.
TEXTS = {"Apache-2.0": "Apache-2.0", "BSD": "BSD", "CC0-1.0": "CC0-1.0", "GPL-2": "GPL", "GPL-3": "GPL", "LGPL-2.1": "LGPL", "LGPL-3": "LGPL", "MPL-2.0": "MPL-2.0"}
#: Stands for no licence in particular.
SHARED = ""
#: Shorter paragraphs of a licence text are headings and the like.
PASSAGE_WORDS = 12


def templates() -> dict[str, list[str]]:
    """All notices, and the paragraphs of the licence texts, each with the items of its list.

    Paragraphs that several licences share are listed under SHARED.
    The AGPL shares its text with version 3 of the GPL but for the name.
    """
    passages: dict[str, list[str]] = {}
    for file, name in TEXTS.items():
        text = (Path(__file__).parent / "licence_texts" / f"{file}.txt").read_text(encoding="utf-8")
        found = [" ".join(p.split()) for p in re.split(r"\n\s*\n(?!\s*[a-z]\) )", text)]
        passages.setdefault(name, []).extend(found)
        if file == "GPL-3":
            passages["AGPL"] = [p.replace("GNU General Public License", "GNU Affero General Public License") for p in found]
    owners: dict[tuple, dict[str, str]] = {}
    for name, found in passages.items():
        for passage in found:
            owners.setdefault(tuple(words_of(passage.encode())), {})[name] = passage
    result = {name: [*texts, f"SPDX-License-Identifier: {SPDX.get(name, name)}", *(f"Licensed under {way}{called}" for called in NAMES[name] for way in ("", "the terms of "))]
              for name, texts in NOTICES.items()}
    for words, by_name in owners.items():
        if len(words) >= PASSAGE_WORDS:
            name, passage = next(iter(by_name.items()))
            result.setdefault(name if len(by_name) == 1 else SHARED, []).append(passage)
    return result
