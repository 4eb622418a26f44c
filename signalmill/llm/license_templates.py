"""Reference phrases and notice templates for licence detection."""

# Licence names, matched as exact phrases anywhere in a text, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening text of each licence's standard notice and its common one-line forms, keyed by label.
TEMPLATES = {
    "agpl": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "licensed under the GNU Affero General Public License",
    ),
    "all-rights-reserved": ("All rights reserved",),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    "cc-by-4.0": (
        "Licensed under CC BY 4.0",
        "Creative Commons Attribution 4.0 International",
    ),
    "cc-by-nc-4.0": (
        "Licensed under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "cc-by-nd-4.0": (
        "Licensed under CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    "cc-by-sa-4.0": (
        "Licensed under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "cc0-1.0": (
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "gpl-2.0": (
        "GNU General Public License, version 2",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ),
    "gpl-3.0": (
        "GNU General Public License, version 3",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    "lgpl": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "licensed under the GNU Lesser General Public License",
    ),
    "mit": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
