"""URLs labelled by hand, which the URL filter learns from, and the rules that go before it.

The hosts are invented in the manner of real ones. Blocked are gambling, pornography, pharmacy and
loan spam, trackers and advert servers, pirated downloads and phishing.
"""

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
         "org/fr/": "allow"}

BLOCKED = """
https://www.royal-casino-online.com/en/slots/free-spins
https://casino-bonus24.net/register?ref=88
http://mega-casino.org/de/roulette
https://bestcasinos.info/top-10
https://play.luckyslots777.com/jackpot
http://slots-forfree.biz/en/12
https://poker-stars-room.com/texas-holdem
http://www.pokerbonus.eu/download
https://m.sportsbetting-tips.com/odds/football
https://bet-now365.com/live
http://www.bets4you.org/en/1881
https://online-lottery-winner.com/claim
http://lotterynumbers.info/prize
https://www.hot-porn-videos.com/watch/9912
http://freeporn-tube.net/categories
https://adult-webcams.org/live/girls
https://xxx-adultdating.com/join
http://sexchat-online.biz/en
https://escort-girls-city.com/profiles
http://cheap-viagra-pills.com/order
https://www.buyviagra-online.org/en/cart
http://cialis-pharmacy24.com/no-prescription
https://diet-pills-miracle.com/weight-loss
http://pills-discount.net/generic
https://payday-loans-fast.com/apply
http://www.badcredit-loans.org/instant
https://quickloans4u.biz/en/cash
https://crypto-doubler-invest.com/profit
http://forex-signals-rich.com/en/earn-money
https://ads.mediapush.com/banner/300x250
http://ads2.clicknetwork.net/serve?zone=4
https://adserver.popunder.org/imp
https://track.clickstream-ads.com/pixel.gif
http://tracker.affiliate-hub.net/r/77
https://track.mailblast.org/open/123
http://click.trackingpixel.info/c
https://warez-downloads.org/crack/keygen
http://torrent-movies-free.com/full-hd
https://www.cracked-software.net/serial-key
http://free-keygen.biz/download.exe
https://secure-login-bank-verify.com/account/update
http://paypa1-account-confirm.net/signin
https://apple-id-locked.info/verify
http://replica-watches-outlet.com/cheap
https://www.fake-handbags.biz/sale
http://seo-spam-links.com/buy-backlinks
https://spam-blaster.org/bulk-email
http://win-free-iphone.info/survey
https://www.casinoclub.com/en/3120
https://live-casino-palace.com/de/44
https://casino-reviews24.org/es/901.html
http://pokerface-online.com/en/7
https://video-poker.org/fr/518
https://freepokerchips.com/en/66?page=2
https://slotmachine-heaven.com/en/2290
https://bets-of-the-day.com/fr/83
https://mobilebets.org/en/5117
https://pornstars-daily.com/en/812
https://www.amateurporn.org/de/19
https://adult-stories.com/es/4005
https://adultfriends-chat.org/en/31
https://mypills-direct.com/en/671
https://www.pillstore.org/de/902
https://viagra-forless.com/fr/2218
https://loans-without-checks.com/en/19
https://homeloans-cheap.org/es/73
https://lottery-results-win.com/en/650
https://ads.bannerworld.com/en/8
https://track.visitstats.com/en/4411
https://spam-mailer.com/de/310
""".split()

ALLOWED = """
https://www.morningherald.com/en/politics/budget-vote
https://news.valleytimes.org/2021/05/flood
http://www.tagesbote-nord.de/kultur/1204
https://lejournaldulac.fr/fr/economie/3391
https://elcorreodelsur.es/es/deportes/77
https://blog.hannah-writes.com/en/5050
http://blog.tomsgarden.org/spring-planting
https://m.recipebox.com/soup/lentil
https://www.kitchenstories.net/en/bread
https://travel.northtrails.com/iceland/ring-road
http://hikers-almanac.org/routes/12
https://library.stateuniversity.edu/catalog/991
http://www.physics.oldcollege.edu/people
https://journals.openscience.org/article/10442
https://museum-of-clocks.org/visit
http://www.cityofmillbrook.gov/water/notices
https://health.countyclinic.org/en/vaccines
https://www.childrenshospital.org/contact
http://docs.fastparser.io/en/latest/install.html
https://developer.maplib.org/guide/tiles
https://wiki.retrocomputers.org/page/8bit
http://forum.sailingboats.com/thread/2204
https://www.chessclub-leith.org/results?page=2
https://shop.woodentoys.com/trains/42
http://www.bicycle-repair.com/de/3737
https://store.secondhandbooks.com/fr/2139
https://weather.hilltop.org/en/8196
http://theatre-royal-bath.com/programme
https://www.symphony-hall.org/de/6652
https://podcast.historyhour.com/episode/31
http://astro.nightsky.org/moon/phases
https://birds-of-the-fens.org/heron
https://www.railway-timetables.com/en/2844?page=2&ref=x
http://maps.oldtown.org/es/8707
https://en.dictionaryroom.com/word/lattice
https://www.parentsweekly.com/school/lunch
http://lawreview.eastcollege.edu/vol/12
https://jobs.harbourworks.com/engineer/7
https://www.farmersmarket.org/en/9826/
http://photos.alpineclub.org/gallery/3
https://thorn.com/en/1
https://marten.org/de/2019
http://www.brenthal.com/fr/5315.html
https://m.tolvane.com/en/6618
https://blog.sherrin.org/es/440
http://www.anthebly.com/en/3431
https://theling.org/de/12?utm_source=feed
https://www.lathwhen.com/es/81
https://m.ingthar.org/en/7120
http://thestan.com/de/64
https://blog.whithen.com/fr/902
http://www.edshan.org/en/15/
https://nationth.com/en/2208
https://www.bleand.org/es/31.html
https://m.gardenpath.com/en/418
https://m.theharbour.org/de/92
http://m.northgate.com/fr/3320
https://www.thatchers.org/en/77
http://www.whetstone-village.org/es/19
https://www.leatherworks.com/en/1208
https://heatherbell.com/de/5501
http://another-day.com/en/63
https://themeadow.com/fr/914.html
https://breathe-yoga.com/en/3307
https://thesouthshore.com/es/28?page=2
https://www.grandmother-knits.com/en/4710
https://theatregoer.com/de/871/
http://motherandchild.org/en/2093
https://www.smallbakery.com/fr/640
https://m.cyclingtours.com/es/1177
https://rivertown-school.org/en/502
https://www.stonebridge.com/en/38
http://oldmill.org/de/2944
https://m.lakeview-hotel.com/en/715
https://pianolessons.com/fr/87
http://www.woodcraft-guild.org/en/6003
https://letters-home.com/en/129
https://m.starlings.org/de/3850
https://www.marblehall.com/es/441
https://applepickers.com/en/2716
http://www.lanternstreet.com/fr/58
""".split()
