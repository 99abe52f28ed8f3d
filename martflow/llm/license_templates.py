"""Default text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """License text and the ``label`` for its matches. ``exact`` requires a word-for-word match."""

    label: str
    text: str
    exact: bool = False


# Phrases that indicate a license family.
KEY_PHRASES = (
    Template("cc-by", "CC BY", exact=True),
    Template("gpl", "General Public License", exact=True),
    Template("reserved", "All rights reserved", exact=True),
)

# Names of public licenses. They can differ by a single word, so they are matched exactly.
LICENSE_NAMES = (
    Template("agpl", "Affero General Public License", exact=True),
    Template("apache-2.0", "Apache License, Version 2.0", exact=True),
    Template("apache-2.0", "Apache License 2.0", exact=True),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0", exact=True),
    Template("bsd", "BSD 2-Clause", exact=True),
    Template("bsd", "BSD 3-Clause", exact=True),
    Template("cc-by", "Creative Commons Attribution", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True),
    Template("cc-by-nd", "CC BY-ND", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    Template("cc0", "CC0 1.0", exact=True),
    Template("gpl-2.0", "GNU General Public License, version 2", exact=True),
    Template("gpl-3.0", "GNU General Public License, version 3", exact=True),
    Template("lgpl", "Lesser General Public License", exact=True),
    Template("mit", "MIT License", exact=True),
    Template("mit", "SPDX-License-Identifier: MIT", exact=True),
    Template("mpl", "Mozilla Public License", exact=True),
)

# License notices and grants. They are often copied with small changes, so matching is fuzzy.
LICENSE_PASSAGES = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = KEY_PHRASES + LICENSE_NAMES + LICENSE_PASSAGES
