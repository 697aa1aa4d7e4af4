"""License names, templates and phrases used to train the license classifier."""

# Names and aliases used in notices for each license family.
LICENSE_NAMES = {
    "AGPL": ("GNU Affero General Public License", "AGPL"),
    "Apache": ("Apache License", "Apache License, Version 2.0", "Apache-2.0"),
    "BSD": ("BSD License", "BSD 2-Clause", "BSD 3-Clause"),
    "CC-BY": ("CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-SA": ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 3",
        "GPL",
    ),
    "ISC": ("ISC License",),
    "LGPL": ("GNU Lesser General Public License", "LGPL"),
    "MIT": ("MIT License", "Expat License"),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "public-domain": ("CC0", "Unlicense"),
}

# License grant sentences, with a placeholder for the license name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Text is available under a {} license.",
    "Distributed under the terms of the {}.",
    "You can redistribute it and/or modify it under the terms of the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Boilerplate phrases that are sufficient to identify a license family.
LICENSE_PHRASES = {
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "SPDX-License-Identifier: MIT",
    ),
    "proprietary": (
        "All rights reserved",
        "may not be reproduced without written permission",
    ),
    "public-domain": (
        "released into the public domain",
        "dedicated to the public domain",
    ),
}

# Negative examples that share vocabulary with the text above but declare no known license.
HARD_NEGATIVES = (
    "The Apache lived on the southern plains.",
    "Restart the Apache server after moving to version 2.0.",
    "A team at MIT released the study.",
    "Wir kommen mit dem Zug.",
    "The general public is free to use the park.",
    "A gnu is a lesser known antelope.",
    "You may not drive without a license.",
    "All seats are reserved.",
    "Human rights apply to all.",
    "The House of Commons was in a creative mood.",
    "Send a copy by mail and cc the office.",
    "The domain is available to the public.",
    "Permission was granted under the terms of the treaty.",
    "BSD is a family of operating systems.",
    "Version 3.0 of this software was released in source and binary forms.",
    *(
        template.format(name)
        for template in GRANT_TEMPLATES
        for name in ("Example License", "house rules")
    ),
)

# Stop words in license names and phrases, too common to use for prefiltering paragraphs.
FUNCTION_WORDS = frozenset(
    "0 2 3 4 a all and any be by for in into is may not of or the this to use with".split()
)
