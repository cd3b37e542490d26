"""Templates for common license notices."""

from collections.abc import Mapping, Sequence

Templates = Mapping[str, Sequence[str]]

# Generic notices with a placeholder for the license name.
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "This work is licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
    "Text is available under {}",
    "License: {}",
)

# License names, SPDX identifiers and clauses from standard notices, each keyed by license family.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "the Expat License"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache Software License",
    ),
    "BSD": ("the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 3",
        "the GNU GPL v2",
        "GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Lesser General Public License, version 3",
        "the LGPL",
    ),
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU Affero General Public License, version 3",
        "the AGPL",
    ),
    "MPL": ("the Mozilla Public License, v. 2.0", "MPL 2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "the Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}
SPDX_IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "GPL": ("GPL-2.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "MPL": ("MPL-2.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}
LICENSE_CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "Apache": ("You may not use this file except in compliance with the License",),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "GPL": (
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "LGPL": (
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "AGPL": (
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work has been dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without permission",
    ),
}

# Synthetic sentences that share vocabulary with license notices but contain no license terms.
HARD_NEGATIVES = (
    "The pilot was licensed under state law",
    "The prisoner was released under supervision",
    "A license is needed to fish in public waters",
    "All seats are reserved",
    "Human rights are for all",
    "The general public may attend",
    "The Apache helicopter was built in a second version",
    "They studied at MIT",
    "The commons were a creative solution",
    "Read the terms of the agreement",
    "This work is available in a new version",
)


def build_standard_templates() -> Templates:
    """Return the templates for each family: all notice and name combinations, SPDX tags and standard clauses."""
    return {
        family: [
            *(
                notice.format(name)
                for name in LICENSE_NAMES.get(family, ())
                for notice in NOTICE_TEMPLATES
            ),
            *(
                f"SPDX-License-Identifier: {identifier}"
                for identifier in SPDX_IDENTIFIERS.get(family, ())
            ),
            *LICENSE_CLAUSES.get(family, ()),
        ]
        for family in LICENSE_NAMES | LICENSE_CLAUSES
    }
