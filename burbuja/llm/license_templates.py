"""Text templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license label and its text. A ``verbatim`` template matches only as an exact phrase."""

    label: str
    text: str
    verbatim: bool = False


# The names under which the three most common licenses are cited.
LICENSE_NAMES = (
    Template("mit", "MIT License", verbatim=True),
    Template("apache", "Apache License", verbatim=True),
    Template("gpl", "General Public License", verbatim=True),
)

# Short license identifiers and standard license notices.
LICENSE_NOTICES = (
    Template("all-rights-reserved", "All rights reserved"),
    Template("cc-by", "CC BY 4.0", verbatim=True),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    Template("lgpl", "Lesser General Public License", verbatim=True),
    Template("agpl", "Affero General Public License", verbatim=True),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies. The software is provided as is and the author "
        "disclaims all warranties with regard to this software",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
