"""Notice templates and synthetic training examples for the licence classifier."""

import random
from collections.abc import Iterator, Mapping, Sequence

UNKNOWN = "unknown"

# Standard short notices, identifiers and distinctive licence text excerpts for each family.
TEMPLATES = {
    "MIT": [
        "Licensed under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ],
    "BSD": [
        "Licensed under the BSD License",
        "Licensed under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ],
    "ISC": [
        "Licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under Apache 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "GPL": [
        "Licensed under the GNU General Public License",
        "Licensed under the GNU GPL",
        "SPDX-License-Identifier: GPL",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License",
        "Licensed under the GNU LGPL",
        "SPDX-License-Identifier: LGPL",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public"
        " License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License",
        "Licensed under the GNU AGPL",
        "SPDX-License-Identifier: AGPL",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public"
        " License as published by the Free Software Foundation",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike License",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "public-domain": [
        "Released into the public domain",
        "CC0 1.0 Universal Public Domain Dedication",
        "This is free and unencumbered software released into the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
    ],
}

# Hard negatives: sentences that use licence terms but grant no licence, or name an unlisted one.
NEGATIVE_SENTENCES = [
    "The pilot lost a license after the inquiry",
    "She studied at MIT and then taught there",
    "MIT researchers published a new version of the study",
    "The Apache web server logs every request to a file",
    "An Apache helicopter was under repair",
    "The gnu is an antelope that the general public rarely sees",
    "The museum is open to the general public free of charge",
    "Seats are reserved for all members",
    "Human rights belong to all people",
    "The band released a creative new version of the song",
    "The House of Commons debated international software standards",
    "Permission was granted to use the hall for any purpose",
    "You may obtain a copy of the report at the front desk",
    "The source code and documentation files are in the archive",
    "Mozilla released a new browser version",
    "Register a domain before the site goes public",
    "Smoking is strictly prohibited in any part of the building",
    "The foundation published its terms and conditions",
    "The attribution of the painting is subject to debate",
    "Please cc me on the written reply",
    "The bar is licensed to serve wine",
    "Doctors are licensed under state law",
    "Licensed under the Eclipse Public License",
    "Licensed under the Artistic License, Version 2.0",
    "Licensed under the Boost Software License",
    "Licensed under the Open Government License",
    "Distributed under the terms of the zlib License",
    "SPDX-License-Identifier: Zlib",
    "See the license file for details",
]

# Data augmentation: text that commonly surrounds a notice, and synonyms for "Licensed".
PREFIXES = [
    "",
    "",
    "This work is",
    "This software is",
    "The text is",
    "Copyright 2020 the authors.",
]
SUFFIXES = [
    "",
    "",
    "See the license file for details.",
    "version 3",
    "unless otherwise noted",
]
VERBS = ["Licensed", "Licensed", "Released", "Distributed", "Available", "Published"]


def generate_example_paragraphs(
    templates: Mapping[str, Sequence[str]], examples_per_family: int = 80
) -> Iterator[dict[str, str]]:
    """Yield labelled paragraphs by adding random context to notices and negative sentences."""
    rng = random.Random(0)
    for family, notices in [*templates.items(), *[(UNKNOWN, NEGATIVE_SENTENCES)] * 4]:
        for i in range(examples_per_family):
            notice = notices[i % len(notices)].replace("Licensed", rng.choice(VERBS))
            parts = [rng.choice(PREFIXES), notice, rng.choice(SUFFIXES)]
            if rng.random() < 0.25:
                parts.append(rng.choice(NEGATIVE_SENTENCES))
            # Open licences often follow "All rights reserved", and take precedence over it.
            if family != UNKNOWN and rng.random() < 0.15:
                parts.insert(0, "All rights reserved.")
            yield {"family": family, "paragraph": " ".join(parts)}
