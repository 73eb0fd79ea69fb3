"""Templates for license detection: common license names and their standard notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies a license.

    Attributes:
        label: The license identifier.
        text: The text to match. Matching is case-insensitive and compares only words.
        percent: Minimum similarity for a match: 100 minus the word edits per 100 template words.
    """

    label: str
    text: str
    percent: int = 100


# License names and short statements, which must match word for word.
NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
    Template("lgpl", "Lesser General Public License"),
    Template("agpl", "Affero General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("bsd", "BSD License"),
    Template("isc", "ISC License"),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("proprietary", "All rights reserved"),
)

# Opening sentences of the published license notices, fuzzy-matched to allow minor edits.
NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
        80,
    ),
    Template(
        "apache",
        """Unless required by applicable law or agreed to in writing, software distributed under
        the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
        KIND, either express or implied.""",
        80,
    ),
    Template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
        80,
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
        80,
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        80,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        80,
    ),
)

TEMPLATES = NAMES + NOTICES
