"""Templates of common licenses: full texts, standard headers and the usual short forms.

Each template names the phrases that decide which license it is, so that one
version is not taken for another with nearly the same wording.
"""

from __future__ import annotations

from importlib import resources

#: Names that follow "under the" or "under" in a notice.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0"],
}
GNU = {"GPL": ("General", ("2.0", "3.0")), "LGPL": ("Lesser General", ("2.1", "3.0")),
       "AGPL": ("Affero General", ("3.0",))}
for _code, (_kind, _versions) in GNU.items():
    for _version in _versions:
        _v = _version.removesuffix(".0")
        NAMES[f"{_code}-{_version}"] = [
            f"GNU {_kind} Public License{word} {_v}" for word in (", version", "", " v")] + [
            f"GNU {_kind} Public License v{_v}", f"GNU {_code} version {_v}", f"GNU {_code} v{_v}", f"GNU {_code}v{_v}",
            f"{_code} version {_v}", f"{_code} v{_v}", f"{_code}v{_v}", f"{_code}-{_version}", f"{_code} {_v}"]
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
           "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
           "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
OPENINGS = ("Licensed", "Released", "Distributed", "Available", "This work is licensed")

GNU_HEADER = ("This {thing} is free software; you can redistribute it and/or modify it under the terms of the {name} "
              "as published by the Free Software Foundation; either version {v} of the License, or (at your option) "
              "any later version.")
MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction")
APACHE_HEADER = ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                 "compliance with the License. You may obtain a copy of the License at "
                 "http://www.apache.org/licenses/LICENSE-2.0")
MPL_HEADER = ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
              "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.")

#: What tells a full text from that of a sister license.
TITLES = {
    "BSD-2-Clause": ["provided with the distribution. THIS SOFTWARE IS"], "BSD-3-Clause": ["endorse or promote products"],
    "GPL-2.0": ["GENERAL PUBLIC LICENSE Version 2"], "GPL-3.0": ["GENERAL PUBLIC LICENSE Version 3"],
    "LGPL-2.0": ["GNU LIBRARY GENERAL PUBLIC LICENSE"], "LGPL-2.1": ["LESSER GENERAL PUBLIC LICENSE Version 2.1"],
    "LGPL-3.0": ["LESSER GENERAL PUBLIC LICENSE Version 3"],
    "GFDL-1.2": ["Free Documentation License Version 1.2"], "GFDL-1.3": ["Free Documentation License Version 1.3"],
}


def common_notices() -> list[tuple[str, str, list[str]]]:
    """(license_id, text, deciding phrases) of every built-in template."""
    out = [
        ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted.", []),
        ("reserved", "All rights reserved.", []), ("MIT", MIT_GRANT, []),
        ("Apache-2.0", APACHE_HEADER, ["Apache License Version 2.0"]),
        ("MPL-2.0", MPL_HEADER, ["Mozilla Public License, v. 2.0"]),
    ]
    folder = resources.files(__package__) / "licenses"
    for file in sorted(folder.iterdir(), key=lambda f: f.name):
        license_id = file.name.removesuffix(".txt")
        out.append((license_id, file.read_text(encoding="utf-8"), TITLES.get(license_id, [])))
    for code, (kind, versions) in GNU.items():
        name = f"GNU {kind} Public License"
        for version in versions:
            v = version.removesuffix(".0")
            for thing in ("program", "library"):
                out.append((f"{code}-{version}", GNU_HEADER.format(thing=thing, name=name, v=v),
                            [name, f"version {v} of the License"]))
    out.append(("LGPL-2.0", GNU_HEADER.format(thing="library", name="GNU Library General Public License", v="2"),
                ["GNU Library General Public License", "version 2 of the License"]))
    short = [(i, f"under {the}{name}") for i, names in NAMES.items() for name in names for the in ("the ", "")]
    for code, name in COMMONS.items():
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            short += [(f"CC-{code}-{version}", f"under {x}") for x in (
                f"a Creative Commons {name} {version} {scope} License", f"the Creative Commons {name} {version} {scope} License",
                f"CC {code} {version}", f"a CC {code} {version}", f"the CC {code} {version}")]
    for license_id, name in short:
        out += [(license_id, f"{opening} {name}", [f"{opening} {name}"]) for opening in OPENINGS]
        if name.startswith("under the "):
            terms = name.replace("under the", "under the terms of the", 1)
            out.append((license_id, terms, [terms]))
    for license_id in sorted({i for i, _ in short}):
        tag = f"SPDX-License-Identifier: {license_id}"
        out.append((license_id, tag, [tag]))
    return out
