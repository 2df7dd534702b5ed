"""License statements and notices to look for: name, label and wording."""

# Short names of licenses; any place where these words follow each other counts.
PHRASES = {
    "mit license": ("mit", "MIT License"),
    "apache license": ("apache", "Apache License"),
    "general public license": ("gpl", "General Public License"),
}

# Statements and notices as their licenses word them.
NOTICES = {
    "mit permission": ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so"""),
    "apache notice": ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at"""),
    "gpl notice": ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation"""),
    "lgpl": ("lgpl", "GNU Lesser General Public License"),
    "agpl": ("agpl", "GNU Affero General Public License"),
    "bsd conditions": ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met"""),
    "isc permission": ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"""),
    "mpl notice": ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    "cc by": ("cc-by", "CC BY 4.0"),
    "cc by sa": ("cc-by-sa", "CC BY-SA 4.0"),
    "cc by nc": ("cc-by-nc", "CC BY-NC 4.0"),
    "cc by nd": ("cc-by-nd", "CC BY-ND 4.0"),
    "cc by nc sa": ("cc-by-nc-sa", "CC BY-NC-SA 4.0"),
    "cc by nc nd": ("cc-by-nc-nd", "CC BY-NC-ND 4.0"),
}
