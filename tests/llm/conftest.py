from __future__ import annotations

import math
import random

import pytest
