"""CSV exports of two small rooms, made up for the tests."""

# Golden room A: unsorted rows, a tied maximum, values on the comfort bounds, a
# Sunday-to-Monday boundary, an empty week, null optional measures and four bad
# rows.  Made up for the tests.
ROOM_A = """Date,Temperature_Celsius(℃),Relative_Humidity(%),DPT(℃),VPD(kPa),Abs Humidity(g/m³)
02/02/2026 00:00,18.0,40,4.2,1.24,6.14
01/02/2026 23:59,24.0,60,15.8,1.19,13.06
31/01/2026 10:01,25.5,39.9,10.8,1.96,9.44
31/01/2026 10:00,25.5,60.9,17.4,1.28,14.41
31/01/2026 10:02,20.0,50,x,1.17,8.64
31/01/2026 10:03,21.0,50,10.2,1.24,9.16
31/01/2026 10:04,22.0,50,11.2,1.32,9.70
31/01/2026 12:30,23.0,60.4,14.9,1.11,12.41
16/02/2026 08:00,17.9,45,,,
31/02/2026 08:00,20.0,50,9.3,1.17,8.64
03/02/2026 08:00,abc,50,9.3,1.17,8.64
03/02/2026 08:01,20.0,,9.3,1.17,8.64
03/02/2026 08:02,NaN,50,9.3,1.17,8.64
"""

# Golden room B: reordered and extra columns, negative values, a week spanning
# New Year, two Januaries and a duplicate timestamp.  Made up for the tests.
ROOM_B = """Relative_Humidity(%),Date,Temperature_Celsius(℃),Battery,DPT(℃),VPD(kPa),Abs Humidity(g/m³)
70,15/01/2025 06:00,-2.0,99,-6.7,0.16,2.95
80,31/12/2025 23:00,4.0,98,0.9,0.16,5.09
90,01/01/2026 06:00,1.0,98,-0.5,0.07,4.67
92,01/01/2026 06:00,2.0,98,0.8,0.06,5.11
"""
