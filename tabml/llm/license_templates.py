"""Text templates for common licences and notices, by SPDX identifier. `Proprietary` marks reserved rights."""

from pyspark.sql import DataFrame, SparkSession

from tabml.sources.tables import create_local_dataframe

_NOTICES = [
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "under CC0 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("ISC", "under the ISC License"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MIT", "under the MIT License"),
    ("MIT", "terms of the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Proprietary", "All rights reserved."),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}


def template_texts() -> list[tuple[str, str]]:
    """Return (licence identifier, template text) pairs, one per text variant."""
    templates = [
        *_NOTICES,
        ("BSD-2-Clause", _BSD_CLAUSES),
        ("BSD-3-Clause", f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    ]
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        gnu_notice = f"under the terms of the {name} as published by the Free Software Foundation"
        templates += [
            (spdx_id, f"{name}, version {version}"),
            (spdx_id, f"{gnu_notice}, either version {version} of"),
        ]
    for terms, full_name in _CREATIVE_COMMONS_TERMS.items():
        for version in ("3.0", "4.0"):
            variants = (
                f"CC {terms}",
                f"Creative Commons {full_name}",
                f"creativecommons.org/licenses/{terms}/",
            )
            templates += [
                (f"CC-{terms}-{version}", f"{variant} {version}")
                for variant in variants
            ]
    spdx_ids = sorted({spdx_id for spdx_id, _ in templates} - {"Proprietary"})
    return templates + [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in spdx_ids
    ]


def common_templates(spark: SparkSession) -> DataFrame:
    """Return `template_texts` as a DataFrame with `license` and `text` columns."""
    return create_local_dataframe(
        spark, template_texts(), "license string, text string"
    )
