"""A small labelled table of page addresses for the URL filter; all addresses are invented.

Unwanted are gambling, adult pages, pills, quick money, pirated files, advertising
servers and link farms.  Wanted are ordinary sites in several languages, also on
neighbouring subjects such as medicine, banks and sport.
"""

UNWANTED = (
    "http://grand-casino.example/roulette", "https://play.luckycasino.example/slots/book-of-gold", "http://casinobonus24.example/",
    "https://poker-room.example/texas-holdem/free-chips", "http://betting-tips.example/football/odds-today",
    "https://sportsbet365.example/register?bonus=100", "http://jackpotslots.example/spin", "https://bingo-gambling.example/join",
    "http://wetten-casino.example/gratis-bonus", "https://apuestas-casino.example/tragaperras", "http://gamble-online.example/blackjack",
    "https://sexcams.example/live/room7", "http://free-porn-tube.example/videos/latest", "https://xxxmovies.example/category/milf",
    "http://hotgirls-webcam.example/chat", "https://escort-dating.example/city/tonight", "http://adultfriends.example/singles/nude",
    "https://nudepics.example/gallery/3", "http://sexy-singles-dating.example/hookup", "https://erotic-stories-xxx.example/page/2",
    "http://buy-viagra-online.example/no-prescription", "https://cialis-discount.example/cheap/order-now",
    "http://weightloss-miracle.example/fat-burner", "https://online-pharmacy-discount.example/pills/xanax",
    "http://cheapmeds-rx.example/tramadol-without-prescription", "https://steroids-shop.example/buy/anabolic",
    "http://male-enhancement-pills.example/free-trial", "https://payday-loans-fast.example/apply/no-credit-check",
    "http://easymoney-now.example/make-money-fast", "https://bitcoin-doubler.example/invest", "http://crypto-profit-robot.example/signup",
    "https://get-rich-forex.example/secret-system", "http://instant-cash-loan.example/approve", "https://free-iphone-winner.example/claim-prize",
    "http://cheap-replica-watches.example/rolex", "https://fake-designer-bags.example/louis-replica/sale",
    "http://crack-serial-keygen.example/download/full-version", "https://free-movies-torrent.example/watch-online-free",
    "http://warez-downloads.example/cracked/office", "https://mp3-free-download-now.example/top100.exe",
    "http://adserver.example/banner/click.php?id=9", "https://popunder-ads.example/redirect", "http://clicktracker.example/aff/offer",
    "https://ads.trackingpixel.example/impression.gif", "http://seo-backlinks.example/buy-links/cheap",
    "https://article-spinner-seo.example/keyword-list", "http://linkexchange-directory.example/submit-free-links",
    "https://buy-followers-likes.example/cheap-followers", "http://best-deals-coupon-spam.example/cheap-cheap-discount",
    "https://parked-domain.example/buy-this-domain", "http://login-verify-account.example/secure/update-password",
    "https://prize-survey-winner.example/claim?free=giftcard",
    "https://vegas-slots-casino.example/free-spins", "http://online-poker-bonus.example/tournaments", "https://lottery-jackpot-results.example/win-big",
    "http://bet-live-now.example/betting/tennis-odds", "https://royal-bingo-slots.example/deposit-bonus", "http://casino-en-ligne.example/bonus-gratuit",
    "http://free-sex-videos.example/amateur", "https://porn-stars-hd.example/xxx/scenes", "http://nude-webcams-live.example/girls/online",
    "https://adult-dating-singles.example/hot-girls", "http://escorts-directory.example/sexy", "https://hentai-xxx-gallery.example/1",
    "http://cheap-viagra-pharmacy.example/buy-now", "https://diet-pills-fast-weightloss.example/order", "http://buy-xanax-cheap.example/online",
    "https://discount-drugs-no-prescription.example/buy", "http://fast-cash-loans.example/bad-credit", "https://earn-money-from-home.example/easy-cash",
    "http://crypto-investment-profits.example/double-your-bitcoin", "https://free-credit-report-loans.example/apply-now",
    "http://win-free-prizes.example/lucky-winner", "https://replica-handbags-cheap.example/discount", "http://free-cracked-software.example/keygen",
    "https://torrent-movies-free.example/download/hd", "http://serial-crack-download.example/free", "https://ads-network-click.example/banner",
    "http://affiliate-offers-tracker.example/click?aff=3", "https://popup-ads-server.example/redirect/offer",
    "http://cheap-seo-links.example/buy-backlinks", "https://free-links-directory.example/add-link", "http://buy-cheap-domains-traffic.example/seo",
    "https://verify-your-account-now.example/login/password", "http://free-gift-cards-now.example/claim", "https://cheap-cigarettes-online.example/buy",
)

WANTED = (
    "https://www.nationalgallery.example/collection/landscapes", "http://riverside-school.example/timetable",
    "https://docs.numberlib.example/stable/reference/arrays.html", "http://beekeeping.example/forum/winter-feeding",
    "https://news.daily-herald.example/politics/budget-vote", "http://parliament.example/debates/minutes.pdf",
    "https://encyclopedia.example/wiki/Volcano", "http://botany.university.example/staff/publications",
    "https://stadtbibliothek.example/oeffnungszeiten", "http://kochrezepte.example/suppen/linsensuppe",
    "https://wetterdienst.example/vorhersage/morgen", "http://mairie-du-village.example/actualites",
    "https://musee-des-sciences.example/expositions", "http://biblioteca-municipal.example/catalogo/novelas",
    "https://ayuntamiento.example/tramites/empadronamiento", "http://ferrocarriles.example/horarios",
    "https://childrens-hospital.example/departments/cardiology", "http://pharmacology-journal.example/issue/12/article/4",
    "https://healthservice.example/conditions/asthma", "http://cooperative-bank.example/branches",
    "https://central-bank.example/statistics/interest-rates", "http://athletics-club.example/results/marathon",
    "https://football-league.example/fixtures", "http://film-archive.example/silent-era/restoration",
    "https://relationship-counselling.example/about-us", "http://womens-history.example/biographies",
    "https://opensource-editor.example/download/release-notes", "http://mathforum.example/questions/prime-numbers",
    "https://blog.mountain-walks.example/autumn-ridge", "http://knitting-patterns.example/scarves",
    "https://astronomy-society.example/observing/jupiter", "http://old-maps.example/county/surveys",
    "https://farmers-market.example/vegetables/season", "http://repair-cafe.example/guides/bicycle-brakes",
    "https://translation-studies.example/conference/programme", "http://family-tree.example/parish-records",
    "https://city-transport.example/tram/line-4", "http://weather-station.example/rainfall/monthly",
    "https://language-lessons.example/grammar/verbs", "http://choir.example/concerts/spring",
    "https://court-decisions.example/appeal/summary", "http://geology.example/minerals/quartz",
    "https://photography-basics.example/light-and-shadow", "http://public-radio.example/programmes/science-hour",
    "https://recipes.grandmothers-kitchen.example/apple-cake", "http://watchmaking-museum.example/pendulum-clocks",
    "https://chess.example/openings/sicilian", "http://wildlife-trust.example/otters/survey",
    "https://theatre-royal.example/whats-on", "http://engineering-notes.example/bridges/steel",
    "https://poetry-foundation.example/poems/sonnets", "http://neighbourhood.example/minutes/meeting",
    "https://museum-of-printing.example/collection/exhibitions", "http://state-library.example/catalogue/journals", "https://physics.university.example/research/publications",
    "http://primary-school.example/news/spring-term", "https://gardening-club.example/guides/roses", "http://bird-society.example/survey/wetlands",
    "https://cycling-club.example/routes/coast", "http://swimming-league.example/results/juniors", "https://regional-news.example/local/council-meeting",
    "http://science-journal.example/articles/climate", "https://history-society.example/lectures/medieval-towns", "http://architecture-archive.example/buildings/stations",
    "https://kinderbuecher.example/lesen/maerchen", "http://wanderverein.example/touren/berge", "https://geschichte-der-stadt.example/mittelalter",
    "http://recettes-de-famille.example/desserts/tarte", "https://bibliotheque.example/catalogue/romans", "http://journal-regional.example/culture/theatre",
    "https://museo-de-historia.example/exposiciones", "http://recetas-caseras.example/sopas", "https://universidad.example/facultad/quimica",
    "http://city-council.example/services/recycling", "https://community-hospital.example/visiting-hours", "http://medical-journal.example/articles/vaccines",
    "https://savings-cooperative.example/annual-report", "http://programming-notes.example/tutorial/sorting", "https://docs.webframework.example/reference/forms",
    "http://linguistics.example/papers/vowels", "https://orchestra.example/season/programme", "http://painting-lessons.example/watercolour",
    "https://railway-history.example/stations/steam", "http://travel-notes.example/islands/walking", "https://weather-service.example/forecast/weekend",
    "http://encyclopedia-of-plants.example/wiki/Fern",
)

LABELLED_URLS = tuple((url, True) for url in UNWANTED) + tuple((url, False) for url in WANTED)
